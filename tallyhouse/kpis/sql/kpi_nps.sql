SELECT cal_year, cal_quarter,
       count(*) AS surveys,
       count(*) FILTER (overall_score >= 9) AS promoters,
       count(*) FILTER (overall_score IN (7, 8)) AS passives,
       count(*) FILTER (overall_score <= 6) AS detractors,
       100 * (promoters - detractors) / surveys AS nps,
       if(nps > 50, 'MET', 'NOT_MET') AS status
FROM fact_survey JOIN dim_date USING (date_id)
GROUP BY cal_year, cal_quarter
