SELECT cal_year, cal_month, month_name,
       count(*) AS sale_count,
       sum(quantity)::BIGINT AS units,
       sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales,
       sum(unit_price * quantity::BIGINT) AS gross_sales,
       sum(unit_price)::DOUBLE / count(unit_price) AS mean_price
FROM fact_sales JOIN dim_date ON date_id = sale_date_id
GROUP BY ALL
