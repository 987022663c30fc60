SELECT branch_name, branch_city, sale_count, units, mean_price
FROM (${view_branch_metrics})
