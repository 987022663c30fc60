SELECT cal_year, cal_month,
       sum(net_profit) AS net_profit,
       sum(expenses) AS expenses,
       ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][2 + sign(sum(net_profit))] AS status
FROM fact_finance JOIN dim_date USING (date_id)
GROUP BY cal_year, cal_month
