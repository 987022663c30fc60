WITH months AS (
    SELECT cal_year, cal_month,
           sum(unit_price * quantity::BIGINT - unit_discount) AS sales,
           count(DISTINCT order_number) AS orders
    FROM fact_sales JOIN dim_date ON date_id = sale_date_id
    GROUP BY ALL
)
SELECT m.cal_month,
       m.sales::DOUBLE / m.orders AS ticket,
       p.sales::DOUBLE / p.orders AS prior_ticket,
       (100 * (m.sales * p.orders - p.sales * m.orders))::DOUBLE
           / nullif(p.sales * m.orders, 0)::DOUBLE AS growth_pct,
       if(growth_pct >= 10, 'MET', 'NOT_MET') AS status
FROM months m LEFT JOIN months p ON p.cal_year = 2023 AND p.cal_month = m.cal_month
WHERE m.cal_year = 2024
