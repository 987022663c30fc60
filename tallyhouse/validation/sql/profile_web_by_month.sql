SELECT channel_name, cal_year, cal_month,
       count(*) AS row_count,
       sum(sessions)::BIGINT AS sessions,
       sum(unique_users)::BIGINT AS unique_users,
       sum(conversions)::BIGINT AS conversions,
       try_cast(round(10000 * sum(conversions) / nullif(sum(sessions), 0))::BIGINT * 0.01
                AS DECIMAL(5, 2)) AS conversion_pct,
       sum(revenue) AS revenue
FROM fact_web JOIN dim_date USING (date_id) JOIN dim_channel USING (channel_id)
GROUP BY ALL
