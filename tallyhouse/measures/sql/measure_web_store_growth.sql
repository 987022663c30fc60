WITH years AS (
    SELECT false AS is_prior, * FROM (${sales_with_attributes}) WHERE cal_year IS NOT NULL
    UNION ALL BY NAME
    SELECT true AS is_prior, * FROM (${sales_a_year_later})
    UNION ALL BY NAME
    SELECT cal_year, cal_quarter FROM dim_date
), sliced AS (
    SELECT *, slice_name NOT LIKE 'app%' OR channel_name = 'App de Bolsillo' AS has_name,
           CASE WHEN slice_name = 'digital' THEN if(channel_type = 'Digital', billed, NULL)
                WHEN slice_name = 'app_segment_a' THEN if(segment = 'A', billed, NULL)
                ELSE billed
           END AS amount,
           channel_name = 'Portal Web' AS is_web, channel_name = 'Tienda de Barrio' AS is_store
    FROM (SELECT *, unnest(['unfiltered', 'app', 'digital', 'app_segment_a']) AS slice_name FROM years)
), totals AS (
    SELECT slice_name, cal_year, cal_quarter,
           coalesce(sum(amount) FILTER (has_name AND NOT is_prior), 0) AS net_sales,
           coalesce(sum(amount) FILTER (is_web AND NOT is_prior), 0) AS web_sales,
           coalesce(sum(amount) FILTER (is_store AND NOT is_prior), 0) AS store_sales,
           nullif(sum(amount) FILTER (is_web AND is_prior), 0) AS web_before,
           nullif(sum(amount) FILTER (is_store AND is_prior), 0) AS store_before
    FROM sliced
    GROUP BY ALL
)
SELECT slice_name, cal_year, cal_quarter, net_sales,
       web_sales, coalesce((web_sales - web_before)::DOUBLE / web_before::DOUBLE, 0) AS web_growth,
       store_sales,
       coalesce((store_sales - store_before)::DOUBLE / store_before::DOUBLE, 0) AS store_growth
FROM totals
