WITH new_days AS (
    SELECT last_id + step AS date_id, last_date + step::INTEGER AS calendar_date
    FROM (
        SELECT *, unnest(generate_series(1, (last_date + INTERVAL 3 YEAR)::DATE - last_date)) AS step
        FROM (SELECT max(date_id) AS last_id, max(calendar_date) AS last_date FROM dim_date)
    )
)
SELECT *,
       year(calendar_date)::INTEGER AS cal_year,
       if(month(calendar_date) <= 6, 1, 2) AS cal_half,
       quarter(calendar_date)::INTEGER AS cal_quarter,
       month(calendar_date)::INTEGER AS cal_month,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][cal_month] AS month_name,
       day(calendar_date)::INTEGER AS cal_day,
       dayofweek(calendar_date)::INTEGER + 1 AS weekday_no,
       ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'][weekday_no]
           AS weekday_name,
       weekofyear(calendar_date)::INTEGER AS iso_week,
       isodow(calendar_date) >= 6 AS is_weekend,
       strftime(calendar_date, '%m-%d') IN ('01-01', '05-01', '07-20', '08-07', '12-08', '12-25')
           AS is_holiday,
       'Q' || cal_quarter || '-' || cal_year AS quarter_label
FROM new_days
