SELECT *,
       (100 * expenses)::DOUBLE / nullif(total_sales, 0)::DOUBLE AS expense_pct,
       if(expense_pct < 20, 'MET', 'NOT_MET') AS status
FROM (
    SELECT cal_year, cal_quarter, sum(total_sales) AS total_sales, sum(expenses) AS expenses
    FROM fact_finance JOIN dim_date USING (date_id)
    GROUP BY ALL
)
