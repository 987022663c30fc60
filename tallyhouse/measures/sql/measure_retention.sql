WITH sales AS (${sales_with_attributes}), scopes AS (
    SELECT CASE grouping(cal_year, branch_id)
               WHEN 3 THEN 'total' WHEN 1 THEN 'year' ELSE 'branch_year'
           END AS grain,
           cal_year, branch_id, count(DISTINCT customer_id) AS buyers
    FROM sales
    GROUP BY ROLLUP (cal_year, branch_id)
    HAVING count(*) > 0
)
SELECT *, last_year_buyers / buyers AS retention
FROM (
    SELECT *, (
        SELECT count(DISTINCT customer_id)
        FROM sales
        WHERE sales.cal_year = 2024
          AND (grain <> 'branch_year' OR sales.branch_id IS NOT DISTINCT FROM scopes.branch_id)
    ) AS last_year_buyers
    FROM scopes
)
