WITH
${loaded_tables}
FROM (
    WITH dim_date AS (FROM loaded_date), dim_product AS (FROM loaded_product),
         dim_customer AS (FROM loaded_customer), dim_branch AS (FROM loaded_branch),
         dim_employee AS (FROM loaded_employee), fact_sales AS (FROM loaded_sales),
         fact_survey AS (FROM loaded_survey)
    SELECT cal_month, net_sales, status, (SELECT min(verdict) FROM (${gate_results})) AS verdict
    FROM (${kpi_sales_vs_budget})
)
