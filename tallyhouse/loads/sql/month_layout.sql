-- The listing of the clustered facts, without the number of files, which the cluster decides.
WITH placed (table_name, date_id, lookup_key) AS (
    SELECT 'fact_sales', sale_date_id, product_id FROM fact_sales
    UNION ALL SELECT 'fact_survey', date_id, customer_id FROM fact_survey
    UNION ALL SELECT 'fact_finance', date_id, branch_id FROM fact_finance
)
SELECT table_name, cal_year, cal_month,
       count(*) AS row_count, count(*) - count(lookup_key) AS null_keys,
       min(lookup_key) AS min_key, max(lookup_key) AS max_key
FROM placed LEFT JOIN dim_date USING (date_id)
GROUP BY ALL
