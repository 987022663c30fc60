SELECT branch_name, branch_city,
       count(*) AS postings,
       sum(total_sales)::DOUBLE / count(*) AS mean_sales,
       sum(net_profit)::DOUBLE / count(*) AS mean_net_profit,
       sum(gross_margin_pct)::DOUBLE / count(gross_margin_pct) AS mean_margin_pct
FROM fact_finance JOIN dim_branch USING (branch_id)
GROUP BY ALL
