WITH links AS (
    SELECT 'fact_sales' AS table_name, sale_date_id, order_date_id, delivery_date_id, product_id,
           customer_id, branch_id, employee_id, channel_id, status_id
    FROM fact_sales
    UNION ALL BY NAME
    SELECT 'fact_survey' AS table_name, date_id, branch_id, customer_id, product_id FROM fact_survey
    UNION ALL BY NAME SELECT 'fact_finance' AS table_name, date_id, branch_id FROM fact_finance
    UNION ALL BY NAME SELECT 'fact_web' AS table_name, date_id, channel_id FROM fact_web
    UNION ALL BY NAME SELECT 'dim_employee' AS table_name, home_branch_id FROM dim_employee
), known (key_name, id) AS (
    SELECT 'date_id', date_id FROM dim_date
    UNION ALL SELECT 'product_id', product_id FROM dim_product
    UNION ALL SELECT 'customer_id', customer_id FROM dim_customer
    UNION ALL SELECT 'branch_id', branch_id FROM dim_branch
    UNION ALL SELECT 'employee_id', employee_id FROM dim_employee
    UNION ALL SELECT 'channel_id', channel_id FROM dim_channel
    UNION ALL SELECT 'status_id', status_id FROM dim_status
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM (UNPIVOT links ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE missing_id)
ANTI JOIN known ON id = missing_id AND ends_with(column_name, key_name)
GROUP BY ALL
