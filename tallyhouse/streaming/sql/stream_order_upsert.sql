SELECT order_number, message_id, changed_at, status_id, delivery_date, quantity, unit_price,
       count(DISTINCT message_id) OVER (PARTITION BY order_number) AS messages,
       min(changed_at) OVER (PARTITION BY order_number) AS first_changed_at
FROM order_feed
WHERE order_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC, message_id DESC) = 1
