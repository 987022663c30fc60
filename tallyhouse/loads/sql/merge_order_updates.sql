WITH news AS (
    FROM order_feed SEMI JOIN dim_status USING (status_id)
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC, message_id DESC) = 1
)
SELECT sale_id, order_number,
       s.status_id AS old_status_id,
       news.status_id AS new_status_id,
       delivery_date_id AS old_delivery_date_id,
       if(delivery_date IS NULL, NULL, coalesce(date_id, sale_date_id)) AS new_delivery_date_id
FROM fact_sales s
JOIN news USING (order_number)
LEFT JOIN dim_date ON strftime(calendar_date, '%Y-%m-%d') = delivery_date
WHERE old_status_id <> new_status_id OR old_delivery_date_id IS DISTINCT FROM new_delivery_date_id
