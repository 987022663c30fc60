SELECT cal_year, cal_month,
       sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales,
       25000000::DECIMAL(18, 2) AS budget,
       (100 * net_sales)::DOUBLE / 25000000 AS attainment_pct,
       if(net_sales >= 25000000, 'MET', 'NOT_MET') AS status
FROM fact_sales JOIN dim_date ON date_id = sale_date_id
WHERE cal_year = 2024
GROUP BY cal_year, cal_month
