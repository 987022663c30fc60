SELECT category,
       count(*) AS sale_count,
       sum(quantity)::BIGINT AS units,
       sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales,
       sum(unit_cost * quantity::BIGINT) AS cogs,
       net_sales - cogs AS gross_profit
FROM fact_sales JOIN dim_product USING (product_id)
GROUP BY category
