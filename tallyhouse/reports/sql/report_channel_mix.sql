SELECT channel_name, count(*) AS sale_count
FROM fact_sales JOIN dim_channel USING (channel_id)
GROUP BY ALL
