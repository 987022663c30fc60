SELECT cal_year, cal_month, count(*) AS sale_count, sum(unit_price * quantity::BIGINT) AS gross_sales
FROM fact_sales JOIN dim_date ON date_id = sale_date_id
GROUP BY ALL
