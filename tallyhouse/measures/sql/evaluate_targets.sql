WITH months AS (
    SELECT cal_year, cal_month,
           sum(billed)::DOUBLE AS sales,
           coalesce(sum(billed - goods_cost)::DOUBLE / nullif(sales, 0), 0) AS margin,
           coalesce(sales / (SELECT nullif(count(*), 0) FROM dim_employee WHERE employee_active), 0)
               AS productivity,
           sales / count(DISTINCT order_number) AS ticket
    FROM (${sales_with_attributes})
    WHERE cal_year IS NOT NULL
    GROUP BY cal_year, cal_month
)
SELECT kpi, cal_year, cal_month, metric_value,
       CASE kpi WHEN 'sales' THEN 25000000 WHEN 'margin' THEN 0.25 WHEN 'productivity' THEN 1500
       END::DOUBLE AS target_value,
       CASE metric_value >= target_value WHEN true THEN 'MET' WHEN false THEN 'NOT_MET' END AS status
FROM months UNPIVOT (metric_value FOR kpi IN (sales, margin, productivity, ticket))
