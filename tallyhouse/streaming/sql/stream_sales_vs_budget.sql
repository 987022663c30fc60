SELECT cal_year, cal_month,
       count(*) AS order_count,
       sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales,
       (100 * net_sales)::DOUBLE / 25000000 AS attainment_pct,
       if(net_sales >= 25000000, 'MET', 'NOT_MET') AS status
FROM (SELECT DISTINCT * FROM order_feed)
JOIN dim_date ON strftime(calendar_date, '%Y-%m-%d') = sale_date
WHERE message_id IN (SELECT message_id FROM (${stream_order_upsert}))
GROUP BY cal_year, cal_month
