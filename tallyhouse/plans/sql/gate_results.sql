-- The quality gate's rows without their free-text message.
WITH measured (check_name, actual, lowest, highest, breach) AS (
    SELECT 'sales_' || dimension_name, orphans::DOUBLE, 0, 0, 'FAIL'
    FROM (${audit_orphan_keys})
    WHERE dimension_name NOT IN ('channel', 'status')
    UNION ALL
    SELECT 'sales_date', count(*), 0, 0, 'FAIL'
    FROM fact_sales ANTI JOIN dim_date ON date_id = sale_date_id
    UNION ALL
    SELECT 'employee_branch', count(*), 0, 0, 'FAIL'
    FROM dim_employee ANTI JOIN dim_branch ON branch_id = home_branch_id
    UNION ALL
    SELECT 'required_fields', count(*), 0, 0, 'WARNING'
    FROM fact_sales WHERE unit_price IS NULL OR quantity IS NULL OR product_id IS NULL
    UNION ALL
    SELECT 'price_covers_cost', count(*), 0, 0, 'WARNING'
    FROM fact_sales WHERE unit_price < unit_cost
    UNION ALL
    SELECT 'discount_cap', count(*), 0, 0, 'WARNING'
    FROM fact_sales WHERE 2::BIGINT * unit_discount > unit_price
    UNION ALL
    SELECT 'date_order', count(*), 0, 0, 'WARNING'
    FROM fact_sales
    JOIN dim_date sold ON sold.date_id = sale_date_id
    JOIN dim_date ordered ON ordered.date_id = order_date_id
    JOIN dim_date delivered ON delivered.date_id = delivery_date_id
    WHERE ordered.calendar_date > sold.calendar_date OR sold.calendar_date > delivered.calendar_date
    UNION ALL
    SELECT 'inactive_customers', avg(if(NOT customer_active, 100, 0)), 0, 20, 'WARNING'
    FROM dim_customer
    UNION ALL
    SELECT 'inactive_products', avg(if(NOT product_active, 100, 0)), 0, 30, 'WARNING'
    FROM dim_product
    UNION ALL
    SELECT 'mean_satisfaction', avg(overall_score), 6, 9, 'WARNING' FROM fact_survey
), judged AS (
    SELECT check_name,
           CASE WHEN actual IS NULL THEN 'FAIL'
                WHEN actual BETWEEN lowest AND highest THEN 'PASS'
                ELSE breach
           END AS status,
           if(lowest = 0, highest, 0)::DOUBLE AS expected,
           actual
    FROM measured
)
SELECT *,
       CASE WHEN bool_or(status = 'FAIL') OVER () THEN 'BLOCKED'
            WHEN bool_or(status = 'WARNING') OVER () THEN 'REVIEW'
            ELSE 'READY'
       END AS verdict
FROM judged
