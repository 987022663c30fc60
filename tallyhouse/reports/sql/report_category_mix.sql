SELECT category, count(*) AS sale_count, sum(unit_price)::DOUBLE / count(unit_price) AS mean_price
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY ALL
