SELECT 'dim_product' AS table_name, count(*) AS row_count, count(DISTINCT sku) AS distinct_codes
FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_code) FROM dim_customer
UNION ALL SELECT 'dim_branch', count(*), count(DISTINCT branch_code) FROM dim_branch
UNION ALL SELECT 'dim_employee', count(*), count(DISTINCT employee_code) FROM dim_employee
