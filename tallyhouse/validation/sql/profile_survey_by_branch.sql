SELECT branch_name,
       count(*) AS surveys,
       sum(service_score) / surveys AS mean_service,
       sum(product_score) / surveys AS mean_product,
       sum(overall_score) / surveys AS mean_overall,
       (round(10000 * count(*) FILTER (would_recommend) / surveys)::BIGINT * 0.01)::DECIMAL(5, 2)
           AS recommend_pct
FROM fact_survey JOIN dim_branch USING (branch_id)
GROUP BY branch_name
