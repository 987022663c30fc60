SELECT 'product' AS dimension_name, count(*) AS orphans
FROM fact_sales ANTI JOIN dim_product USING (product_id)
UNION ALL SELECT 'customer', count(*) FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
UNION ALL SELECT 'branch', count(*) FROM fact_sales ANTI JOIN dim_branch USING (branch_id)
UNION ALL SELECT 'employee', count(*) FROM fact_sales ANTI JOIN dim_employee USING (employee_id)
UNION ALL SELECT 'channel', count(*) FROM fact_sales ANTI JOIN dim_channel USING (channel_id)
UNION ALL SELECT 'status', count(*) FROM fact_sales ANTI JOIN dim_status USING (status_id)
