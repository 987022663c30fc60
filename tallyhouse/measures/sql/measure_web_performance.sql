WITH traffic AS (
    SELECT CASE grouping(cal_year, channel_name)
               WHEN 3 THEN 'total' WHEN 1 THEN 'year' ELSE 'channel_year'
           END AS grain,
           cal_year, channel_name,
           sum(sessions)::BIGINT AS sessions,
           sum(conversions)::BIGINT AS conversions,
           coalesce(sum(revenue), 0) AS revenue,
           sum(if(cal_month = 11, sessions, 0)) AS november,
           sum(if(cal_month = 10, sessions, 0)) AS october
    FROM fact_web LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_channel USING (channel_id)
    GROUP BY ROLLUP (cal_year, channel_name)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (november, october),
       coalesce(conversions / nullif(sessions, 0), 0) AS conversion_rate,
       conversion_rate / 0.05 AS conversion_attainment,
       coalesce((november - october) / nullif(october, 0), 0) AS traffic_growth,
       (revenue - 50000)::DOUBLE / 50000 AS marketing_roi,
       marketing_roi / 3 AS marketing_attainment
FROM traffic
