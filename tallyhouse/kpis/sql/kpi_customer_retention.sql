WITH buyers AS (
    SELECT list(DISTINCT cal_year) AS bought_in
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_customer USING (customer_id)
    WHERE customer_active
    GROUP BY customer_id
)
SELECT cal_year,
       count(*) AS customers,
       count(*) FILTER (list_contains(bought_in, cal_year + 1)) AS retained,
       100 * retained / customers AS retention_pct,
       if(retention_pct >= 80, 'MET', 'NOT_MET') AS status
FROM (SELECT bought_in, unnest(bought_in) AS cal_year FROM buyers)
WHERE cal_year < 2025
GROUP BY cal_year
