WITH ledger AS (
    SELECT CASE grouping(cal_year, b.branch_id)
               WHEN 3 THEN 'total' WHEN 1 THEN 'year' ELSE 'branch_year'
           END AS grain,
           cal_year, b.branch_id,
           avg(net_profit::DOUBLE / nullif(total_sales, 0)::DOUBLE) AS ebitda,
           sum(expenses)::DOUBLE / nullif(sum(total_sales), 0)::DOUBLE AS expense_ratio,
           sum(net_profit) AS net_profit
    FROM fact_finance f
    LEFT JOIN dim_date USING (date_id)
    LEFT JOIN dim_branch b ON b.branch_id = f.branch_id
    GROUP BY ROLLUP (cal_year, b.branch_id)
    HAVING count(*) > 0
), invested AS (
    SELECT *,
           if(grain = 'branch_year', (branch_id IS NOT NULL)::BIGINT,
              (SELECT count(*) FROM dim_branch)) AS branches
    FROM ledger
)
SELECT * EXCLUDE (branches),
       ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][2 + sign(net_profit)] AS liquidity,
       net_profit::DOUBLE / nullif(500000 * branches, 0) AS roi,
       coalesce(ebitda / 0.15, 0) AS ebitda_attainment,
       coalesce(0.2 / nullif(expense_ratio, 0), 0) AS expense_attainment,
       coalesce(roi / 0.25, 0) AS roi_attainment
FROM invested
