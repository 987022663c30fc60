SELECT if(grouping(cal_year) = 1, 'total', 'year') AS grain, cal_year,
       min(calendar_date) AS first_date,
       max(calendar_date) AS last_date,
       (last_date - first_date)::INTEGER AS span_days,
       count(*) AS day_count,
       count(DISTINCT cal_year) AS year_count,
       count(DISTINCT cal_month) AS month_count
FROM dim_date
GROUP BY ROLLUP (cal_year)
