SELECT *,
       rank() OVER (ORDER BY net_sales DESC) AS sales_rank,
       CASE WHEN 5 * sales_rank <= count(*) OVER () THEN 'A'
            WHEN 2 * sales_rank <= count(*) OVER () THEN 'B'
            ELSE 'C'
       END AS value_segment
FROM (
    SELECT customer_id, c.segment, coalesce(sum(billed), 0) AS net_sales
    FROM dim_customer c LEFT JOIN (${sales_with_attributes}) USING (customer_id)
    GROUP BY ALL
)
