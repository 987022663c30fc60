SELECT product_name, count(*) AS sale_count, sum(quantity)::BIGINT AS units
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL
ORDER BY sale_count DESC, product_name
LIMIT 10
