SELECT customer_id, customer_code, count(*) AS sale_count,
       sum(coalesce(unit_price * quantity::BIGINT, 0)
           - coalesce(unit_discount * quantity::BIGINT, 0))::DECIMAL(38, 2) AS net_sales
FROM fact_sales LEFT JOIN dim_customer USING (customer_id)
GROUP BY ALL
