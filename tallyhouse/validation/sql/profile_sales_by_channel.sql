SELECT channel_name, channel_type,
       count(*) AS sale_count,
       sum(quantity)::BIGINT AS units,
       sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales
FROM fact_sales JOIN dim_channel USING (channel_id)
GROUP BY ALL
