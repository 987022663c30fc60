SELECT count(*) AS sale_count,
       count(*) - count(lead_days) AS undelivered,
       count(*) FILTER (lead_days < 0) AS delivered_before_order,
       min(lead_days)::INTEGER AS min_lead_days,
       max(lead_days)::INTEGER AS max_lead_days,
       trunc(avg(lead_days))::INTEGER AS mean_lead_days
FROM (
    SELECT delivered.calendar_date - ordered.calendar_date AS lead_days
    FROM fact_sales
    JOIN dim_date ordered ON ordered.date_id = order_date_id
    LEFT JOIN dim_date delivered ON delivered.date_id = delivery_date_id
)
