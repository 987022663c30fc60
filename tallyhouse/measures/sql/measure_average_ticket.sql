WITH years AS (
    SELECT false AS is_prior, * FROM (${sales_with_attributes}) WHERE cal_year IS NOT NULL
    UNION ALL BY NAME
    SELECT true AS is_prior, * FROM (${sales_a_year_later})
), tickets AS (
    SELECT is_prior,
           CASE grouping(cal_month, branch_region)
               WHEN 3 THEN 'year' WHEN 1 THEN 'month' ELSE 'region_month'
           END AS grain,
           cal_year, cal_month, branch_region,
           count(DISTINCT order_number) AS order_count,
           sum(billed)::DOUBLE / order_count AS ticket
    FROM years
    GROUP BY is_prior, cal_year, ROLLUP (cal_month, branch_region)
)
SELECT t.* EXCLUDE (is_prior),
       coalesce(p.ticket, 0) AS prior_ticket,
       coalesce((t.ticket - p.ticket) / nullif(p.ticket, 0), 0) AS growth
FROM tickets t
LEFT JOIN tickets p
    ON p.is_prior AND p.grain = t.grain AND p.cal_year = t.cal_year
    AND p.cal_month IS NOT DISTINCT FROM t.cal_month
    AND p.branch_region IS NOT DISTINCT FROM t.branch_region
WHERE NOT t.is_prior
