SELECT branch_name, cal_year,
       sum(net_profit) AS net_profit,
       500000::DECIMAL(18, 2) AS investment,
       (100 * sum(net_profit))::DOUBLE / 500000 AS roi_pct,
       if(roi_pct > 25, 'MET', 'NOT_MET') AS status
FROM fact_finance JOIN dim_branch USING (branch_id) JOIN dim_date USING (date_id)
GROUP BY branch_name, cal_year
