SELECT branch_name, branch_city, cal_year, cal_quarter, total_sales, net_profit,
       (100::BIGINT * net_profit)::DOUBLE / nullif(total_sales, 0)::DOUBLE AS ebitda_pct,
       if(sign(total_sales) * (100::BIGINT * net_profit - 15::BIGINT * total_sales) > 0,
          'MET', 'NOT_MET') AS status
FROM fact_finance JOIN dim_branch USING (branch_id) JOIN dim_date USING (date_id)
WHERE cal_year = 2024
