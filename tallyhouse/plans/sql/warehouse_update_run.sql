WITH appended AS (
    FROM fact_sales
    UNION ALL BY NAME
    FROM (${loadable_messages}) ANTI JOIN fact_sales USING (order_number)
    QUALIFY row_number() OVER (
        PARTITION BY order_number ORDER BY date_trunc('month', received_at), message_id) = 1
), news AS (
    SELECT order_number, delivery_date, date_id AS delivered_on, true AS has_news
    FROM order_feed SEMI JOIN dim_status USING (status_id)
    LEFT JOIN dim_date ON strftime(calendar_date, '%Y-%m-%d') = delivery_date
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY changed_at DESC, message_id DESC) = 1
), versions AS (
    SELECT false AS is_new, * FROM fact_sales
    UNION ALL BY NAME
    SELECT true AS is_new, appended.* REPLACE (
        CASE WHEN has_news IS NULL THEN delivery_date_id
             WHEN delivery_date IS NOT NULL THEN coalesce(delivered_on, sale_date_id)
        END AS delivery_date_id)
    FROM appended LEFT JOIN news USING (order_number)
), marts AS (
    SELECT is_new, branch_id, sold.cal_year, sold.cal_month,
           sum(coalesce(unit_price * quantity::BIGINT, 0)
               - coalesce(unit_discount * quantity::BIGINT, 0)) AS net_sales,
           count(DISTINCT order_number) AS order_count, count(DISTINCT customer_id) AS buyers,
           count(delivered.calendar_date - ordered.calendar_date) AS deliveries,
           count(*) FILTER (delivered.calendar_date - ordered.calendar_date <= 5) AS on_time
    FROM versions SEMI JOIN dim_branch USING (branch_id)
    JOIN dim_date sold ON sold.date_id = sale_date_id
    LEFT JOIN dim_date ordered ON ordered.date_id = order_date_id
    LEFT JOIN dim_date delivered ON delivered.date_id = delivery_date_id
    GROUP BY ALL
)
SELECT branch_id, cal_year, cal_month,
       coalesce(o.net_sales, 0) AS old_net_sales, n.net_sales AS new_net_sales,
       coalesce(o.order_count, 0) AS old_order_count, n.order_count AS new_order_count,
       coalesce(o.buyers, 0) AS old_buyers, n.buyers AS new_buyers,
       coalesce(o.deliveries, 0) AS old_deliveries, n.deliveries AS new_deliveries,
       coalesce(o.on_time, 0) AS old_on_time, n.on_time AS new_on_time
FROM (FROM marts WHERE is_new) n
LEFT JOIN (FROM marts WHERE NOT is_new) o USING (branch_id, cal_year, cal_month)
WHERE (old_net_sales, old_order_count, old_buyers, old_deliveries, old_on_time)
   != (new_net_sales, new_order_count, new_buyers, new_deliveries, new_on_time)
