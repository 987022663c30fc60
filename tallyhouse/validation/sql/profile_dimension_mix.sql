WITH everyone (table_name, attribute_1, attribute_2, attribute_3, flag) AS (
    SELECT 'dim_product', category, subcategory, NULL, product_active FROM dim_product
    UNION ALL
    SELECT 'dim_customer', segment, customer_region, customer_type, customer_active FROM dim_customer
    UNION ALL
    SELECT 'dim_branch', branch_city, branch_type, NULL, branch_active FROM dim_branch
    UNION ALL
    SELECT 'dim_employee', branch_name, department, job_role, employee_active
    FROM dim_employee JOIN dim_branch ON branch_id = home_branch_id
)
SELECT * EXCLUDE (flag),
       count(*) AS members, count(*) FILTER (flag) AS active, count(*) FILTER (NOT flag) AS inactive
FROM everyone
GROUP BY ALL
