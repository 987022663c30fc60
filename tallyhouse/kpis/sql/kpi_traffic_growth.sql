SELECT channel_name, cal_year, cal_month, sessions,
       lag(sessions) OVER (PARTITION BY channel_name ORDER BY cal_year, cal_month) AS prior_sessions,
       if(prior_sessions > 0, 100 * (sessions - prior_sessions) / prior_sessions, NULL) AS growth_pct,
       if(growth_pct >= 15, 'MET', 'NOT_MET') AS status
FROM (${kpi_conversion_rate})
