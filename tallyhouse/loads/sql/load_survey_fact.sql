SELECT *,
       (service_score + product_score) // 2 AS overall_score,
       overall_score >= 7 AS would_recommend
FROM (
    SELECT row_number() OVER (ORDER BY f.survey_id) AS survey_id, f.survey_id AS source_survey_id,
           date_id, branch_id, customer_id, product_id,
           least(greatest(service_score, 1), 10) AS service_score,
           least(greatest(product_score, 1), 10) AS product_score
    FROM fact_survey f
    SEMI JOIN dim_date USING (date_id)
    SEMI JOIN dim_branch USING (branch_id)
    SEMI JOIN dim_customer USING (customer_id)
    WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM dim_product)
)
