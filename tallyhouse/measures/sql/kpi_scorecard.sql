WITH sales AS (
    SELECT coalesce(sum(billed), 0)::DOUBLE AS net,
           sum(goods_cost)::DOUBLE AS cogs,
           sum(billed - goods_cost)::DOUBLE AS profit,
           nullif(count(DISTINCT order_number), 0) AS orders,
           count(DISTINCT order_number) FILTER (lead_days <= 5) AS on_time,
           nullif(count(DISTINCT customer_id), 0) AS buyers,
           count(DISTINCT customer_id) FILTER (cal_year = 2024) AS last_year_buyers
    FROM (${sales_with_attributes})
), earlier AS (
    SELECT nullif(sum(billed), 0)::DOUBLE / count(DISTINCT order_number) AS ticket,
           nullif(sum(billed), 0)::DOUBLE / count(DISTINCT customer_id) AS ltv
    FROM (${sales_a_year_later})
), finance AS (
    FROM (${measure_branch_finance}) WHERE grain = 'total'
), experience AS (
    FROM (${measure_customer_experience}) WHERE grain = 'total'
), web AS (
    FROM (${measure_web_performance}) WHERE grain = 'total'
), branches AS (
    FROM (${measure_branch_productivity}) WHERE grain = 'total'
)
SELECT kpi, coalesce(measured, 0)::DOUBLE AS kpi_value, target::DOUBLE AS kpi_target, kpi_source
FROM (VALUES
    ('sales', (SELECT net / 25000000 FROM sales), 1, 'fact_sales'),
    ('margin', (SELECT (profit / nullif(net, 0) >= 0.25)::DOUBLE FROM sales), 1, 'fact_sales'),
    ('ticket', (SELECT net / orders / (SELECT ticket FROM earlier) - 1 FROM sales), 0.1,
     'fact_sales, dim_date'),
    ('on_time', (SELECT on_time / orders FROM sales), 0.95, 'fact_sales, dim_date'),
    ('ebitda', (SELECT ebitda_attainment FROM finance), 1, 'fact_finance'),
    ('expenses', (SELECT expense_attainment FROM finance), 1, 'fact_finance'),
    ('roi', (SELECT roi_attainment FROM finance), 1, 'fact_finance, dim_branch'),
    ('nps', (SELECT nps_attainment FROM experience), 1, 'fact_survey'),
    ('retention', (SELECT last_year_buyers / buyers FROM sales), 0.8, 'fact_sales, dim_date'),
    ('satisfaction', (SELECT satisfaction_attainment FROM experience), 1, 'fact_survey'),
    ('ltv', (SELECT net / buyers / (SELECT ltv FROM earlier) - 1 FROM sales), 0.15,
     'fact_sales, dim_date'),
    ('conversion', (SELECT conversion_attainment FROM web), 1, 'fact_web'),
    ('traffic', (SELECT traffic_growth FROM web), 0.15, 'fact_web, dim_date'),
    ('marketing', (SELECT (coalesce(sum(revenue), 0) - 50000)::DOUBLE / 150000 FROM fact_web), 1,
     'fact_web'),
    ('area', (SELECT area_attainment FROM branches), 1, 'fact_sales, dim_branch'),
    ('turnover', (SELECT cogs / 48000000 FROM sales), 1, 'fact_sales'),
    ('productivity', (SELECT productivity_attainment FROM branches), 1, 'fact_sales, dim_employee')
) AS lines (kpi, measured, target, kpi_source)
