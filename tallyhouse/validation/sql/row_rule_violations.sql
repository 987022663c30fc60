WITH verdicts AS (
    SELECT 'dim_date' AS table_name, date_id AS row_id,
           cal_quarter NOT BETWEEN 1 AND 4 AS "range cal_quarter",
           cal_month NOT BETWEEN 1 AND 12 AS "range cal_month",
           cal_day NOT BETWEEN 1 AND 31 AS "range cal_day",
           length(month_name) > 20 AS "length month_name",
           length(weekday_name) > 15 AS "length weekday_name",
           length(quarter_label) > 10 AS "length quarter_label",
           COLUMNS('^(date_id|cal.*|weekday_no)') IS NULL AS "required \0"
    FROM dim_date
    UNION ALL BY NAME
    SELECT 'dim_product' AS table_name, product_id AS row_id,
           length(sku) > 50 AS "length sku",
           length(product_name) > 200 AS "length product_name",
           length(COLUMNS('.*category|brand|product_line')) > 100 AS "length \0",
           COLUMNS('product_id|sku|product_name|.*category') IS NULL AS "required \0"
    FROM dim_product
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, customer_id AS row_id,
           length(customer_code) > 20 AS "length customer_code",
           length(customer_name) > 200 AS "length customer_name",
           length(COLUMNS('customer_type|segment')) > 50 AS "length \0",
           length(COLUMNS('customer_(city|region)')) > 100 AS "length \0",
           COLUMNS('customer_(id|code|name|type)') IS NULL AS "required \0"
    FROM dim_customer
    UNION ALL BY NAME
    SELECT 'dim_branch' AS table_name, branch_id AS row_id,
           length(branch_code) > 10 AS "length branch_code",
           length(branch_name) > 150 AS "length branch_name",
           length(address) > 200 AS "length address",
           length(COLUMNS('branch_(city|region)')) > 100 AS "length \0",
           length(branch_type) > 50 AS "length branch_type",
           COLUMNS('branch_(id|code|name|city|region|type)') IS NULL AS "required \0"
    FROM dim_branch
    UNION ALL BY NAME
    SELECT 'dim_employee' AS table_name, employee_id AS row_id,
           length(employee_code) > 15 AS "length employee_code",
           length(employee_name) > 200 AS "length employee_name",
           length(COLUMNS('job_role|department')) > 100 AS "length \0",
           COLUMNS('employee_(id|code|name)|job_role|home_branch_id') IS NULL AS "required \0"
    FROM dim_employee
    UNION ALL BY NAME
    SELECT 'dim_channel' AS table_name, channel_id AS row_id,
           length(channel_code) > 10 AS "length channel_code",
           length(channel_name) > 50 AS "length channel_name",
           length(channel_type) > 30 AS "length channel_type",
           COLUMNS('channel_(id|code|name)') IS NULL AS "required \0"
    FROM dim_channel
    UNION ALL BY NAME
    SELECT 'dim_status' AS table_name, status_id AS row_id,
           length(status_code) > 10 AS "length status_code",
           length(status_description) > 50 AS "length status_description",
           COLUMNS('status_.*') IS NULL AS "required \0"
    FROM dim_status
    UNION ALL BY NAME
    SELECT 'fact_sales' AS table_name, sale_id AS row_id,
           length(order_number) > 20 AS "length order_number",
           quantity <= 0 AS "range quantity",
           COLUMNS('unit_(price|cost)') < 0 AS "range \0",
           unit_discount < 0 OR unit_discount > unit_price AS "range unit_discount",
           COLUMNS(* EXCLUDE (delivery_date_id, employee_id, unit_discount)) IS NULL AS "required \0"
    FROM fact_sales
    UNION ALL BY NAME
    SELECT 'fact_survey' AS table_name, survey_id AS row_id,
           COLUMNS('.*_score') NOT BETWEEN 1 AND 10 AS "range \0",
           COLUMNS(* EXCLUDE (product_id, would_recommend)) IS NULL AS "required \0"
    FROM fact_survey
)
SELECT table_name, row_id,
       split_part(tested, ' ', 2) AS column_name, split_part(tested, ' ', 1) AS rule_kind
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME tested VALUE is_broken)
WHERE is_broken
