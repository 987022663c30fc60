WITH months AS (
    SELECT coalesce(strftime(calendar_date, '%Y-%m'), 'undated') AS item,
           sum(billed) AS net, sum(goods_cost) AS cost, net - cost AS profit
    FROM (${sales_with_attributes})
    GROUP BY 1
), calls (object_name, item, exact_value, ratio_value) AS (
    SELECT 'net_sales', item, net, NULL FROM months
    UNION ALL SELECT 'cogs', item, cost, NULL FROM months
    UNION ALL SELECT 'gross_profit', item, profit, NULL FROM months
    UNION ALL SELECT 'sales_attainment', item, NULL, net::DOUBLE / 25000000 FROM months
    UNION ALL SELECT 'margin', item, NULL, if(net = 0, 0, profit::DOUBLE / net::DOUBLE) FROM months
    UNION ALL
    SELECT 'margin_met', item, (net > 0 AND 4 * profit >= net OR net < 0 AND 4 * profit <= net)::INT,
           NULL
    FROM months
    UNION ALL SELECT 'row_counts', table_name, row_count, NULL FROM (${profile_row_counts})
    UNION ALL SELECT 'scorecard', kpi, NULL, kpi_value FROM (${kpi_scorecard})
)
SELECT object_name, item, exact_value::DECIMAL(38, 2) AS exact_value,
       ratio_value::DOUBLE AS ratio_value
FROM calls
