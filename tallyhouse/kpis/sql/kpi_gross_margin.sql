SELECT cal_year, cal_quarter, cal_month,
       sum((unit_price - unit_discount) * quantity::BIGINT) AS net_sales,
       sum(unit_cost * quantity::BIGINT) AS cogs,
       sum((unit_price - unit_discount - unit_cost) * quantity::BIGINT) AS gross_profit,
       (100 * gross_profit)::DOUBLE / nullif(net_sales, 0)::DOUBLE AS margin_pct,
       if(margin_pct >= 25, 'MET', 'NOT_MET') AS status
FROM fact_sales JOIN dim_date ON date_id = sale_date_id
GROUP BY cal_year, cal_quarter, cal_month
