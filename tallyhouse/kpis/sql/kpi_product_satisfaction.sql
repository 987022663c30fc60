SELECT product_name, category,
       count(*) AS surveys,
       sum(product_score) / surveys AS mean_score,
       if(mean_score > 8, 'MET', 'NOT_MET') AS status
FROM fact_survey JOIN dim_product USING (product_id)
GROUP BY product_name, category
HAVING surveys >= 10
