WITH reports (kpi_number, report_name, statuses) AS (
    SELECT 1, 'kpi_sales_vs_budget', list(status) FROM (${kpi_sales_vs_budget})
    UNION ALL
    SELECT 2, 'kpi_gross_margin', list(status) FROM (${kpi_gross_margin})
    UNION ALL
    SELECT 3, 'kpi_average_ticket', list(status) FROM (${kpi_average_ticket})
    UNION ALL
    SELECT 4, 'kpi_channel_growth', list(status) FROM (${kpi_channel_growth})
    UNION ALL
    SELECT 5, 'kpi_product_pareto', list(status) FROM (${kpi_product_pareto})
    UNION ALL
    SELECT 6, 'kpi_on_time_delivery', list(status) FROM (${kpi_on_time_delivery})
    UNION ALL
    SELECT 7, 'kpi_branch_ebitda', list(status) FROM (${kpi_branch_ebitda})
    UNION ALL
    SELECT 8, 'kpi_expense_ratio', list(status) FROM (${kpi_expense_ratio})
    UNION ALL
    SELECT 9, 'kpi_branch_roi', list(status) FROM (${kpi_branch_roi})
    UNION ALL
    SELECT 10, 'kpi_liquidity', list(status) FROM (${kpi_liquidity})
    UNION ALL
    SELECT 11, 'kpi_nps', list(status) FROM (${kpi_nps})
    UNION ALL
    SELECT 12, 'kpi_customer_retention', list(status) FROM (${kpi_customer_retention})
    UNION ALL
    SELECT 13, 'kpi_product_satisfaction', list(status) FROM (${kpi_product_satisfaction})
    UNION ALL
    SELECT 14, 'kpi_customer_ltv', list(status) FROM (${kpi_customer_ltv})
    UNION ALL
    SELECT 15, 'kpi_conversion_rate', list(status) FROM (${kpi_conversion_rate})
    UNION ALL
    SELECT 16, 'kpi_traffic_growth', list(status) FROM (${kpi_traffic_growth})
    UNION ALL
    SELECT 17, 'kpi_marketing_roi', list(status) FROM (${kpi_marketing_roi})
    UNION ALL
    SELECT 18, 'kpi_sales_per_area', list(status) FROM (${kpi_sales_per_area})
    UNION ALL
    SELECT 19, 'kpi_inventory_turnover', list(status) FROM (${kpi_inventory_turnover})
    UNION ALL
    SELECT 20, 'kpi_employee_productivity', list(status) FROM (${kpi_employee_productivity})
)
SELECT kpi_number, report_name,
       coalesce(len(statuses), 0) AS report_rows,
       coalesce(len([s FOR s IN statuses IF s IN ('MET', 'POSITIVE', 'IN_RANGE')]), 0) AS rows_met
FROM reports
