WITH entries AS (
    SELECT branch_id, date_id, total_sales AS posted FROM fact_finance
    UNION ALL BY NAME
    SELECT branch_id, sale_date_id AS date_id,
           coalesce(unit_price * quantity::BIGINT, 0)
               - coalesce(unit_discount * quantity::BIGINT, 0) AS booked
    FROM fact_sales
)
SELECT branch_id, cal_year, cal_month,
       sum(posted) AS ledger_sales,
       sum(booked) AS booked_sales,
       coalesce(ledger_sales, 0) - coalesce(booked_sales, 0) AS sales_gap,
       (100 * sales_gap)::DOUBLE / nullif(booked_sales, 0)::DOUBLE AS gap_pct,
       CASE WHEN count(booked) = 0 THEN 'LEDGER_ONLY'
            WHEN count(posted) = 0 THEN 'SALES_ONLY'
            ELSE 'BOTH'
       END AS found_in
FROM entries JOIN dim_date USING (date_id)
GROUP BY branch_id, cal_year, cal_month
