-- Every sale under the period that holds its date plus one year.
SELECT s.* EXCLUDE (calendar_date, cal_year, cal_quarter, cal_month),
       d.cal_year, d.cal_quarter, d.cal_month
FROM (${sales_with_attributes}) s
JOIN dim_date d ON d.calendar_date = s.calendar_date + INTERVAL 1 YEAR
