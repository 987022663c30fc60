WITH buyers AS (
    SELECT customer_id, segment, cal_year,
           sum(unit_price * quantity::BIGINT - unit_discount) AS bought
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_customer USING (customer_id)
    GROUP BY ALL
), segments AS (
    SELECT segment, cal_year, count(*) AS customers, sum(bought)::DOUBLE / count(bought) AS mean_ltv
    FROM buyers
    GROUP BY ALL
)
SELECT *,
       lag(mean_ltv) OVER (PARTITION BY segment ORDER BY cal_year) AS prior_ltv,
       100 * (mean_ltv - prior_ltv) / nullif(prior_ltv, 0) AS growth_pct,
       if(growth_pct >= 15, 'MET', 'NOT_MET') AS status
FROM segments
