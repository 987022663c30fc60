SELECT cal_year, cal_month,
       count(*) AS postings,
       sum(total_sales) AS total_sales,
       sum(total_cost) AS total_cost,
       sum(gross_profit) AS gross_profit,
       sum(gross_margin_pct)::DOUBLE / count(gross_margin_pct) AS mean_margin_pct
FROM fact_finance JOIN dim_date USING (date_id)
GROUP BY ALL
