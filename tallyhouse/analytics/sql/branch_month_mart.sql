WITH entries AS (
    SELECT branch_id,
           unnest((SELECT list(DISTINCT {'cal_year': cal_year, 'cal_month': cal_month})
                   FROM dim_date), recursive := true)
    FROM dim_branch
    UNION ALL BY NAME
    SELECT branch_id, cal_year, cal_month, billed, goods_cost, order_number, customer_id, lead_days
    FROM (${sales_with_attributes})
    WHERE cal_year IS NOT NULL
    UNION ALL BY NAME
    SELECT branch_id, cal_year, cal_month, net_profit FROM fact_finance JOIN dim_date USING (date_id)
    UNION ALL BY NAME
    SELECT branch_id, cal_year, cal_month, overall_score FROM fact_survey JOIN dim_date USING (date_id)
)
SELECT branch_id, cal_year, cal_month,
       coalesce(sum(billed), 0) AS net_sales,
       coalesce(sum(goods_cost), 0) AS cogs,
       count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_id) AS buyers,
       count(lead_days) AS deliveries,
       count(*) FILTER (lead_days <= 5) AS on_time,
       coalesce(sum(net_profit), 0) AS net_profit,
       count(overall_score) AS surveys,
       100 * (count(*) FILTER (overall_score >= 9) - count(*) FILTER (overall_score <= 6))
           / nullif(surveys, 0) AS nps
FROM entries SEMI JOIN dim_branch USING (branch_id)
GROUP BY branch_id, cal_year, cal_month
