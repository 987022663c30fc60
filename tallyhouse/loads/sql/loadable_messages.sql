-- The distinct order messages that keep the sales fact's rules, in that fact's columns.
FROM (
    SELECT DISTINCT message_id, received_at, order_number,
           sold.date_id AS sale_date_id,
           coalesce(ordered.date_id, sold.date_id) AS order_date_id,
           if(delivery_date IS NULL, NULL, coalesce(delivered.date_id, sold.date_id))
               AS delivery_date_id,
           product_id, customer_id, branch_id, employee_id, channel_id, status_id, quantity,
           round(COLUMNS('unit_.*'), 2)::DECIMAL(18, 2) AS "\0"
    FROM order_feed
    JOIN dim_date sold ON strftime(sold.calendar_date, '%Y-%m-%d') = sale_date
    LEFT JOIN dim_date ordered ON strftime(ordered.calendar_date, '%Y-%m-%d') = order_date
    LEFT JOIN dim_date delivered ON strftime(delivered.calendar_date, '%Y-%m-%d') = delivery_date
)
SEMI JOIN dim_product USING (product_id)
SEMI JOIN dim_customer USING (customer_id)
SEMI JOIN dim_branch USING (branch_id)
SEMI JOIN dim_channel USING (channel_id)
SEMI JOIN dim_status USING (status_id)
WHERE length(order_number) <= 20 AND quantity > 0 AND unit_price >= 0 AND unit_cost >= 0
  AND coalesce(unit_discount, 0) BETWEEN 0 AND unit_price
  AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM dim_employee))
