SELECT CASE grouping(cal_year, b.branch_id, category)
           WHEN 7 THEN 'total' WHEN 3 THEN 'year' WHEN 5 THEN 'branch' ELSE 'category'
       END AS grain,
       cal_year, b.branch_id, category,
       count(*) AS surveys,
       count(*) FILTER (overall_score >= 9) AS promoters,
       count(*) FILTER (overall_score <= 6) AS detractors,
       (promoters - detractors) / surveys AS nps,
       100 * (promoters - detractors) / surveys / 50 AS nps_attainment,
       sum(product_score) / surveys AS mean_product_score,
       mean_product_score / 8 AS satisfaction_attainment
FROM fact_survey f
LEFT JOIN dim_date USING (date_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_branch b ON b.branch_id = f.branch_id
GROUP BY GROUPING SETS ((), (cal_year), (b.branch_id), (category))
HAVING count(*) > 0
