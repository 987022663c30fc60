WITH days AS (
    SELECT date_id AS sale_date_id,
           first(date_id) OVER (PARTITION BY cal_year, cal_month ORDER BY calendar_date) AS date_id
    FROM dim_date
), entries (date_id, branch_id, sold, spent) AS (
    SELECT unnest((SELECT list(DISTINCT date_id) FROM days)), branch_id, 0, 0 FROM dim_branch
    UNION ALL
    SELECT date_id, branch_id, (unit_price - coalesce(unit_discount, 0)) * quantity::BIGINT,
           unit_cost * quantity::BIGINT
    FROM fact_sales JOIN days USING (sale_date_id) SEMI JOIN dim_branch USING (branch_id)
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
)
SELECT date_id, branch_id,
       sum(sold)::DECIMAL(18, 2) AS total_sales,
       sum(spent)::DECIMAL(18, 2) AS total_cost,
       round(sum(sold) * 0.15, 2)::DECIMAL(18, 2) AS expenses,
       (total_sales - total_cost)::DECIMAL(18, 2) AS gross_profit,
       (gross_profit - expenses)::DECIMAL(18, 2) AS net_profit,
       try_cast(round((1000000::BIGINT * gross_profit)::DOUBLE
                      / nullif(100::BIGINT * total_sales, 0)::DOUBLE)::DECIMAL(30, 0) * 0.01
                AS DECIMAL(5, 2)) AS gross_margin_pct
FROM entries
GROUP BY date_id, branch_id
