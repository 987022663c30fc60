SELECT *,
       100 * conversions / nullif(sessions, 0) AS conversion_pct,
       if(conversion_pct BETWEEN 4 AND 6, 'IN_RANGE', 'OUT_OF_RANGE') AS status
FROM (
    SELECT channel_name, cal_year, cal_month,
           sum(sessions)::BIGINT AS sessions, sum(conversions)::BIGINT AS conversions
    FROM fact_web JOIN dim_date USING (date_id) JOIN dim_channel USING (channel_id)
    WHERE channel_type = 'Digital'
    GROUP BY ALL
)
