WITH years AS (
    SELECT false AS is_prior, * FROM (${sales_with_attributes}) WHERE cal_year IS NOT NULL
    UNION ALL BY NAME
    SELECT true AS is_prior, * FROM (${sales_a_year_later})
)
SELECT if(grouping(cal_quarter) = 1, 'year', 'quarter') AS grain,
       channel_name, cal_year, cal_quarter,
       sum(billed) FILTER (NOT is_prior) AS net_sales,
       coalesce(sum(billed) FILTER (is_prior), 0) AS prior_sales,
       coalesce((net_sales - prior_sales)::DOUBLE / nullif(prior_sales, 0)::DOUBLE, 0) AS growth
FROM years
WHERE channel_name IS NOT NULL
GROUP BY channel_name, cal_year, ROLLUP (cal_quarter)
HAVING bool_or(NOT is_prior)
