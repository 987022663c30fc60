SELECT row_number() OVER (ORDER BY message_id) AS sale_id, * EXCLUDE (message_id, received_at)
FROM (${loadable_messages})
WHERE message_id IN (SELECT message_id FROM (${stream_order_upsert}))
