SELECT category, cal_year,
       sum(unit_cost * quantity::BIGINT) AS cogs,
       1200000::DECIMAL(18, 2) AS inventory,
       cogs::DOUBLE / 1200000 AS turnover,
       if(turnover > 40, 'MET', 'NOT_MET') AS status
FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_product USING (product_id)
GROUP BY category, cal_year
