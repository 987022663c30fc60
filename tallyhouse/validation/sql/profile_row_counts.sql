SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_branch', count(*) FROM dim_branch
UNION ALL SELECT 'dim_employee', count(*) FROM dim_employee
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_status', count(*) FROM dim_status
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_finance', count(*) FROM fact_finance
UNION ALL SELECT 'fact_survey', count(*) FROM fact_survey
UNION ALL SELECT 'fact_web', count(*) FROM fact_web
