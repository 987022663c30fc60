SELECT category,
       count(*) AS sale_count,
       sum(quantity)::BIGINT AS units,
       sum((unit_price - unit_discount) * quantity::BIGINT) AS net_sales,
       sum(unit_price)::DOUBLE / count(unit_price) AS mean_price
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL
