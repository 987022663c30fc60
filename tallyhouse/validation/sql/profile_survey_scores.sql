SELECT service_score, product_score, overall_score,
       count(*) AS surveys,
       (round(10000 * count(*) / sum(count(*)) OVER ())::BIGINT * 0.01)::DECIMAL(5, 2) AS share_pct
FROM fact_survey
GROUP BY service_score, product_score, overall_score
