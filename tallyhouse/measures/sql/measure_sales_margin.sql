SELECT CASE grouping(cal_year, cal_month, category)
           WHEN 7 THEN 'total' WHEN 3 THEN 'year' WHEN 1 THEN 'month' ELSE 'category_year'
       END AS grain,
       cal_year, cal_month, category,
       sum(billed) AS net_sales,
       sum(goods_cost) AS cogs,
       net_sales::DOUBLE / 25000000 AS sales_attainment,
       net_sales - cogs AS gross_profit,
       coalesce(gross_profit::DOUBLE / nullif(net_sales, 0)::DOUBLE, 0) AS margin,
       (margin >= 0.25)::INTEGER AS margin_met,
       cogs::DOUBLE / 1200000 AS turnover,
       turnover / 40 AS turnover_attainment
FROM (${sales_with_attributes})
GROUP BY GROUPING SETS ((), (cal_year), (cal_year, cal_month), (category, cal_year))
HAVING count(*) > 0
