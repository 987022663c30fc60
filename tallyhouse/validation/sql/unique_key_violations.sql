WITH held (table_name, key_name, key_value) AS (
    SELECT 'fact_finance', 'date_id|branch_id', date_id || '|' || branch_id FROM fact_finance
    UNION ALL SELECT 'fact_web', 'date_id|channel_id', date_id || '|' || channel_id FROM fact_web
    UNION ALL SELECT 'dim_date', 'date_id', date_id::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_date', 'calendar_date', calendar_date::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_product', 'product_id', product_id::VARCHAR FROM dim_product
    UNION ALL SELECT 'dim_product', 'sku', sku FROM dim_product
    UNION ALL SELECT 'dim_customer', 'customer_id', customer_id::VARCHAR FROM dim_customer
    UNION ALL SELECT 'dim_customer', 'customer_code', customer_code FROM dim_customer
    UNION ALL SELECT 'dim_branch', 'branch_id', branch_id::VARCHAR FROM dim_branch
    UNION ALL SELECT 'dim_branch', 'branch_code', branch_code FROM dim_branch
    UNION ALL SELECT 'dim_employee', 'employee_id', employee_id::VARCHAR FROM dim_employee
    UNION ALL SELECT 'dim_employee', 'employee_code', employee_code FROM dim_employee
    UNION ALL SELECT 'dim_channel', 'channel_id', channel_id::VARCHAR FROM dim_channel
    UNION ALL SELECT 'dim_channel', 'channel_code', channel_code FROM dim_channel
    UNION ALL SELECT 'dim_status', 'status_id', status_id::VARCHAR FROM dim_status
    UNION ALL SELECT 'dim_status', 'status_code', status_code FROM dim_status
    UNION ALL SELECT 'fact_sales', 'sale_id', sale_id::VARCHAR FROM fact_sales
    UNION ALL SELECT 'fact_sales', 'order_number', order_number FROM fact_sales
    UNION ALL SELECT 'fact_survey', 'survey_id', survey_id::VARCHAR FROM fact_survey
)
SELECT *, count(*) AS copies FROM held GROUP BY ALL HAVING count(*) > 1
