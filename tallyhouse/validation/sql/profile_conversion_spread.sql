SELECT channel_name, avg(rate) AS mean_pct, min(rate) AS min_pct, max(rate) AS max_pct
FROM (
    SELECT channel_name, 100 * conversions::BIGINT / nullif(sessions, 0) AS rate
    FROM fact_web JOIN dim_channel USING (channel_id)
)
GROUP BY ALL
