WITH counts AS (
    FROM (${profile_row_counts}) WHERE table_name NOT IN ('dim_channel', 'dim_status')
)
SELECT 'total_rows' AS metric, sum(row_count)::DECIMAL(38, 2) AS metric_value FROM counts
UNION ALL SELECT 'tables_with_data', count(*) FROM counts WHERE row_count > 0
UNION ALL SELECT 'total_sales', sum(unit_price * quantity::BIGINT - unit_discount) FROM fact_sales
UNION ALL SELECT 'active_customers', count(*) FROM dim_customer WHERE customer_active
UNION ALL SELECT 'active_products', count(*) FROM dim_product WHERE product_active
UNION ALL SELECT 'active_employees', count(*) FROM dim_employee WHERE employee_active
UNION ALL SELECT 'active_branches', count(*) FROM dim_branch WHERE branch_active
