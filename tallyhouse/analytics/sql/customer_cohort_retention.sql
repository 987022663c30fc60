WITH sales AS (
    SELECT customer_id, billed, 4 * cal_year + cal_quarter - 1 AS bought_in,
           min(bought_in) OVER (PARTITION BY customer_id) AS cohort
    FROM (${sales_with_attributes}) SEMI JOIN dim_customer USING (customer_id)
    WHERE cal_year IS NOT NULL
), cohorts AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
), followed AS (
    SELECT cohort, bought_in, cohort_size,
           count(DISTINCT customer_id) AS buyers, coalesce(sum(billed), 0) AS net_sales
    FROM (
        SELECT *, unnest(generate_series(cohort, (SELECT max(bought_in) FROM sales))) AS bought_in
        FROM cohorts
    )
    LEFT JOIN sales USING (cohort, bought_in)
    GROUP BY ALL
)
SELECT cohort // 4 AS cohort_year, cohort % 4 + 1 AS cohort_quarter,
       (bought_in - cohort)::INTEGER AS quarters_since,
       cohort_size, buyers, 100 * buyers / cohort_size AS retention_pct, net_sales,
       (sum(net_sales) OVER (PARTITION BY cohort ORDER BY bought_in))::DOUBLE / cohort_size
           AS cumulative_ltv
FROM followed
