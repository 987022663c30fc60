SELECT branch_name, cal_year, cal_month,
       count(DISTINCT employee_id) AS sellers,
       sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales,
       net_sales::DOUBLE / sellers AS sales_per_seller,
       if(sales_per_seller > 1500, 'MET', 'NOT_MET') AS status
FROM fact_sales
JOIN dim_date ON date_id = sale_date_id
JOIN dim_branch USING (branch_id)
JOIN dim_employee USING (employee_id)
WHERE employee_active
GROUP BY branch_name, cal_year, cal_month
