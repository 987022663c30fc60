SELECT customer_name, count(*) AS purchases, sum(unit_price * quantity::BIGINT) AS gross_sales
FROM fact_sales JOIN dim_customer USING (customer_id)
GROUP BY ALL
ORDER BY gross_sales DESC NULLS LAST, customer_name
LIMIT 5
