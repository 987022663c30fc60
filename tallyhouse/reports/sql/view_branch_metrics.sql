SELECT branch_name, branch_city,
       count(sale_id) AS sale_count,
       sum(quantity)::BIGINT AS units,
       sum((unit_price - unit_discount) * quantity::BIGINT) AS net_sales,
       sum(unit_price)::DOUBLE / count(unit_price) AS mean_price,
       sum(profit)::DOUBLE / count(profit) AS mean_profit,
       count(DISTINCT customer_id) AS customers
FROM dim_branch
LEFT JOIN (
    SELECT *, (unit_price - unit_discount - unit_cost) * quantity::BIGINT AS profit FROM fact_sales
) USING (branch_id)
GROUP BY ALL
