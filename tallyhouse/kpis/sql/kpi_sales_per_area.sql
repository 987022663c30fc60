SELECT branch_name, branch_city, cal_year, cal_month,
       sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales,
       200 AS area_m2,
       net_sales::DOUBLE / 200 AS sales_per_m2,
       if(sales_per_m2 > 5000, 'MET', 'NOT_MET') AS status
FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_branch USING (branch_id)
GROUP BY branch_name, branch_city, cal_year, cal_month
