WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS after_gap
    FROM (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
), visits AS (
    SELECT user_id, min(ts)::DATE AS started_on,
           date_trunc('month', min(ts))::DATE AS started_in,
           bool_or(event_type = 'purchase') AS converts,
           sum(value) FILTER (event_type = 'purchase' AND isfinite(value)) AS spent
    FROM (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts) AS visit
        FROM marked
    )
    GROUP BY user_id, visit
), periods AS (
    SELECT if(started_on IS NULL, 'month', 'day') AS grain,
           coalesce(started_on, started_in) AS period_start,
           count(*) AS sessions,
           count(DISTINCT user_id) AS unique_users,
           count(*) FILTER (converts) AS conversions,
           100 * conversions / sessions AS conversion_pct,
           coalesce(sum(spent), 0) AS revenue
    FROM visits
    GROUP BY GROUPING SETS ((started_on), (started_in))
)
SELECT grain, period_start, date_id, 2::BIGINT AS channel_id, periods.* EXCLUDE (grain, period_start)
FROM periods LEFT JOIN dim_date ON calendar_date = period_start
