WITH quarters AS (
    SELECT channel_name, cal_year, cal_quarter,
           sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales,
           count(DISTINCT order_number) AS order_count
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_channel USING (channel_id)
    GROUP BY ALL
)
SELECT *,
       lag(net_sales) OVER (PARTITION BY channel_name ORDER BY cal_year, cal_quarter) AS prior_sales,
       (100 * (net_sales - prior_sales))::DOUBLE / nullif(prior_sales, 0)::DOUBLE AS growth_pct,
       if(channel_name ILIKE '%web%' AND growth_pct >= 15
          OR channel_name ILIKE '%tienda%' AND growth_pct >= 8, 'MET', 'NOT_MET') AS status
FROM quarters
