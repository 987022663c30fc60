WITH sales AS (${sales_with_attributes})
SELECT slice_name,
       (SELECT coalesce(sum(billed), 0) FROM sales
        WHERE (any_date OR cal_year = 2025 AND cal_quarter = 3)
          AND (any_channel OR channel_type = 'Digital')
          AND (any_segment OR segment = 'A') AND (any_branch OR branch_active)) AS net_sales,
       (SELECT count(DISTINCT customer_id) FROM sales
        WHERE cal_year = 2024 AND (any_channel OR channel_type = 'Digital')
          AND (any_segment OR segment = 'A') AND (any_branch OR branch_active)) AS last_year_buyers,
       (SELECT coalesce(sum(net_profit), 0)
        FROM fact_finance LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_branch USING (branch_id)
        WHERE (any_date OR cal_year = 2025 AND cal_quarter = 3)
          AND (any_branch OR branch_active)) AS net_profit,
       (SELECT count(*)
        FROM fact_survey LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_branch USING (branch_id)
        LEFT JOIN dim_customer USING (customer_id)
        WHERE (any_date OR cal_year = 2025 AND cal_quarter = 3)
          AND (any_segment OR segment = 'A') AND (any_branch OR branch_active)) AS surveys,
       (SELECT coalesce(sum(sessions), 0)::BIGINT
        FROM fact_web LEFT JOIN dim_date USING (date_id) LEFT JOIN dim_channel USING (channel_id)
        WHERE (any_date OR cal_year = 2025 AND cal_quarter = 3)
          AND (any_channel OR channel_type = 'Digital')) AS sessions,
       (SELECT count(*) FROM dim_employee LEFT JOIN dim_branch ON branch_id = home_branch_id
        WHERE employee_active AND (any_branch OR branch_active)) AS headcount
FROM (VALUES
    ('unfiltered', true, true, true, true),
    ('q3_2025', false, true, true, true),
    ('digital', true, false, true, true),
    ('segment_a', true, true, false, true),
    ('open_branches', true, true, true, false),
    ('combined', false, false, false, false)
) AS slices (slice_name, any_date, any_channel, any_segment, any_branch)
