WITH buyers AS (
    SELECT segment, list(DISTINCT cal_year) AS bought_in
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id JOIN dim_customer USING (customer_id)
    WHERE customer_active
    GROUP BY customer_id, segment
), kept AS (
    SELECT segment, cal_year, count(*) AS customers,
           100 * count(*) FILTER (list_contains(bought_in, cal_year + 1)) / count(*) AS retention_pct
    FROM (SELECT *, unnest(bought_in) AS cal_year FROM buyers)
    WHERE cal_year < 2025
    GROUP BY ALL
), heard AS (
    SELECT segment, cal_year, count(*) AS responses,
           100 * (count(*) FILTER (overall_score >= 9) - count(*) FILTER (overall_score <= 6))
               / count(*) AS nps
    FROM fact_survey JOIN dim_date USING (date_id) JOIN dim_customer USING (customer_id)
    WHERE customer_active
    GROUP BY ALL
)
SELECT kept.*, coalesce(responses, 0) AS surveys, nps,
       coalesce(retention_pct >= 80 AND nps <= 50, false) AS captive
FROM kept
LEFT JOIN heard ON heard.cal_year = kept.cal_year AND heard.segment IS NOT DISTINCT FROM kept.segment
