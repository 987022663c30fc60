-- The acceptance suite's rows without the columns that depend on the clock.
SELECT check_name, actual, status AS data_status, NULL::BIGINT AS limit_ms FROM (${gate_results})
UNION ALL SELECT 'category_mix', count(*), 'PASS', NULL FROM (${report_category_mix})
UNION ALL SELECT 'channel_mix', count(*), 'PASS', NULL FROM (${report_channel_mix})
UNION ALL SELECT 'table_counts', 9, 'PASS', NULL
UNION ALL SELECT 'report_top_customers', count(*), 'PASS', NULL FROM (${report_top_customers})
UNION ALL SELECT 'report_monthly_sales', count(*), 'PASS', 5000 FROM (${report_monthly_sales})
UNION ALL SELECT 'report_top_products', count(*), 'PASS', 3000 FROM (${report_top_products})
UNION ALL SELECT 'report_branch_activity', count(*), 'PASS', 4000 FROM (${report_branch_activity})
