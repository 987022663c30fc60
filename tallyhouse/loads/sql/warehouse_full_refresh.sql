WITH
${loaded_tables},
loaded (table_name, rows_loaded) AS (
    SELECT 'dim_date', count(*) FROM loaded_date
    UNION ALL SELECT 'dim_product', count(*) FROM loaded_product
    UNION ALL SELECT 'dim_customer', count(*) FROM loaded_customer
    UNION ALL SELECT 'dim_branch', count(*) FROM loaded_branch
    UNION ALL SELECT 'dim_employee', count(*) FROM loaded_employee
    UNION ALL SELECT 'dim_channel', count(*) FROM loaded_channel
    UNION ALL SELECT 'dim_status', count(*) FROM loaded_status
    UNION ALL SELECT 'fact_sales', count(*) FROM loaded_sales
    UNION ALL SELECT 'fact_finance', count(*) FROM loaded_finance
    UNION ALL SELECT 'fact_survey', count(*) FROM loaded_survey
    UNION ALL SELECT 'fact_web', count(*) FROM loaded_web
)
SELECT table_name, row_count AS rows_read, rows_loaded, row_count - rows_loaded AS rows_refused
FROM (${profile_row_counts}) JOIN loaded USING (table_name)
