WITH metrics (report_name, metric, was_met, is_met) AS (
    SELECT 'kpi_sales_vs_budget', net_sales::DOUBLE, net_sales >= 1000000, net_sales >= 25000000
    FROM (${kpi_sales_vs_budget})
    UNION ALL
    SELECT 'kpi_gross_margin', margin_pct, margin_pct BETWEEN 25 AND 30, margin_pct >= 25
    FROM (${kpi_gross_margin})
    UNION ALL
    SELECT 'kpi_traffic_growth', growth_pct, growth_pct >= 20, growth_pct >= 15
    FROM (${kpi_traffic_growth})
    UNION ALL
    SELECT 'kpi_marketing_roi', revenue::DOUBLE, revenue > 40000, revenue > 200000
    FROM (${kpi_marketing_roi})
    UNION ALL
    SELECT 'kpi_inventory_turnover', cogs::DOUBLE, cogs > 800000, cogs > 48000000
    FROM (${kpi_inventory_turnover})
    UNION ALL
    SELECT 'kpi_employee_productivity', sales_per_seller,
           sales_per_seller > 50000, sales_per_seller > 1500
    FROM (${kpi_employee_productivity})
)
SELECT report_name,
       count(metric) AS value_count,
       min(metric) AS min_value,
       max(metric) AS max_value,
       avg(metric) AS mean_value,
       stddev_samp(metric) AS sd_value,
       quantile_cont(metric, 0.5) AS p50,
       quantile_cont(metric, 0.6) AS p60,
       quantile_cont(metric, 0.95) AS p95,
       avg(was_met::INTEGER) AS old_met_share,
       avg(is_met::INTEGER) AS new_met_share
FROM (VALUES
    ('kpi_sales_vs_budget'), ('kpi_gross_margin'), ('kpi_traffic_growth'), ('kpi_marketing_roi'),
    ('kpi_inventory_turnover'), ('kpi_employee_productivity')
) AS reports (report_name)
LEFT JOIN metrics USING (report_name)
GROUP BY report_name
