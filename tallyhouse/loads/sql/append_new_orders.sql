WITH entering AS (
    SELECT order_number, min(date_trunc('month', received_at))::DATE AS batch_month
    FROM (${loadable_messages}) ANTI JOIN fact_sales USING (order_number)
    GROUP BY ALL
), batches AS (
    SELECT batch_month, messages, count(order_number) AS appended,
           (sum(count(order_number)) OVER (ORDER BY batch_month))::BIGINT AS so_far,
           (SELECT coalesce(max(sale_id), 0) FROM fact_sales) AS last_stored
    FROM (
        SELECT date_trunc('month', received_at)::DATE AS batch_month,
               count(DISTINCT message_id) AS messages
        FROM order_feed
        GROUP BY ALL
    )
    LEFT JOIN entering USING (batch_month)
    GROUP BY batch_month, messages
)
SELECT batch_month, messages, appended,
       if(appended > 0, last_stored + so_far - appended + 1, NULL) AS first_sale_id,
       if(appended > 0, last_stored + so_far, NULL) AS last_sale_id,
       (SELECT count(*) FROM fact_sales) + so_far AS stored_rows
FROM batches
