SELECT status_description,
       count(*) AS sale_count,
       sum(quantity)::BIGINT AS units,
       sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales
FROM fact_sales JOIN dim_status USING (status_id)
GROUP BY ALL
