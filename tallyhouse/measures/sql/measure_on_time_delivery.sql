SELECT CASE grouping(cal_month, branch_id)
           WHEN 3 THEN 'total' WHEN 1 THEN 'month' ELSE 'branch'
       END AS grain,
       cal_year, cal_month, branch_id,
       count(DISTINCT order_number) AS order_count,
       count(DISTINCT order_number) FILTER (lead_days <= 5) AS on_time_orders,
       on_time_orders / order_count AS on_time_share
FROM (${sales_with_attributes})
GROUP BY GROUPING SETS ((), (cal_year, cal_month), (branch_id))
HAVING count(*) > 0
