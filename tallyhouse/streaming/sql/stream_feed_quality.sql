SELECT received_at::DATE AS received_day,
       count(DISTINCT message_id) AS messages,
       count(*) - messages AS repeats,
       count(DISTINCT message_id) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late,
       count(DISTINCT message_id) FILTER (sku IS NULL OR customer_code IS NULL OR branch_code IS NULL)
           AS orphans,
       count(DISTINCT message_id) FILTER (unit_price IS NULL OR quantity IS NULL OR product_id IS NULL)
           AS missing_required,
       count(DISTINCT message_id) FILTER (unit_price < unit_cost) AS below_cost,
       count(DISTINCT message_id) FILTER (2::BIGINT * unit_discount > unit_price) AS deep_discounts,
       CASE WHEN orphans > 0 THEN 'FAIL'
            WHEN missing_required + below_cost + deep_discounts > 0 THEN 'WARNING'
            ELSE 'PASS'
       END AS status
FROM order_feed
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_branch USING (branch_id)
GROUP BY received_day
