WITH years AS (
    SELECT false AS is_prior, * FROM (${sales_with_attributes}) WHERE cal_year IS NOT NULL
    UNION ALL BY NAME
    SELECT true AS is_prior, * FROM (${sales_a_year_later})
), worth AS (
    SELECT is_prior,
           CASE grouping(segment, cal_quarter)
               WHEN 3 THEN 'year' WHEN 1 THEN 'segment_year' ELSE 'segment_quarter'
           END AS grain,
           segment, cal_year, cal_quarter,
           count(DISTINCT customer_id) AS buyers,
           sum(billed)::DOUBLE / buyers AS ltv
    FROM years
    GROUP BY is_prior, cal_year, ROLLUP (segment, cal_quarter)
)
SELECT w.* EXCLUDE (is_prior),
       coalesce(p.ltv, 0) AS prior_ltv,
       coalesce((w.ltv - p.ltv) / nullif(p.ltv, 0), 0) AS growth
FROM worth w
LEFT JOIN worth p
    ON p.is_prior AND p.grain = w.grain AND p.cal_year = w.cal_year
    AND p.segment IS NOT DISTINCT FROM w.segment
    AND p.cal_quarter IS NOT DISTINCT FROM w.cal_quarter
WHERE NOT w.is_prior
