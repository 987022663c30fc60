SELECT cal_year, cal_quarter,
       sum(revenue) AS revenue,
       50000::DECIMAL(18, 2) AS spend,
       sum(revenue) - spend AS net_return,
       (100 * net_return)::DOUBLE / 50000 AS roi_pct,
       if(roi_pct > 300, 'MET', 'NOT_MET') AS status
FROM fact_web JOIN dim_date USING (date_id)
GROUP BY cal_year, cal_quarter
