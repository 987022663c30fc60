WITH scopes AS (
    SELECT CASE grouping(cal_year, branch_id)
               WHEN 3 THEN 'total' WHEN 1 THEN 'year' ELSE 'branch_month'
           END AS grain,
           branch_id, cal_year, cal_month, sum(billed) AS net_sales
    FROM (${sales_with_attributes})
    GROUP BY GROUPING SETS ((), (cal_year), (branch_id, cal_year, cal_month))
    HAVING count(*) > 0
), equipped AS (
    SELECT *,
           (SELECT 200 * count(*) FROM dim_branch b
            WHERE grain <> 'branch_month' OR b.branch_id = scopes.branch_id) AS area_m2,
           (SELECT count(*) FROM dim_employee
            WHERE employee_active
              AND (grain <> 'branch_month' OR home_branch_id = scopes.branch_id)) AS headcount
    FROM scopes
)
SELECT *,
       net_sales::DOUBLE / nullif(area_m2, 0) AS sales_per_m2,
       coalesce(sales_per_m2 / 5000, 0) AS area_attainment,
       coalesce(net_sales::DOUBLE / nullif(headcount, 0), 0) AS sales_per_employee,
       sales_per_employee / 1500 AS productivity_attainment
FROM equipped
