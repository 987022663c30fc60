SELECT sold.cal_year, sold.cal_month,
       count(*) AS deliveries,
       count(*) FILTER (delivered.calendar_date - ordered.calendar_date <= 5) AS on_time,
       100 * on_time / deliveries AS on_time_pct,
       if(on_time_pct >= 95, 'MET', 'NOT_MET') AS status
FROM fact_sales
JOIN dim_date sold ON sold.date_id = sale_date_id
JOIN dim_date ordered ON ordered.date_id = order_date_id
JOIN dim_date delivered ON delivered.date_id = delivery_date_id
GROUP BY sold.cal_year, sold.cal_month
