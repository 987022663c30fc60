WITH cells (table_name, kind, content) AS (
    SELECT 'dim_date', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM dim_date
    UNION ALL
    SELECT 'dim_product', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM dim_product
    UNION ALL
    SELECT 'dim_customer', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM dim_customer
    UNION ALL
    SELECT 'dim_branch', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM dim_branch
    UNION ALL
    SELECT 'dim_employee', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM dim_employee
    UNION ALL
    SELECT 'dim_channel', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM dim_channel
    UNION ALL
    SELECT 'dim_status', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM dim_status
    UNION ALL
    SELECT 'fact_sales', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM fact_sales
    UNION ALL
    SELECT 'fact_finance', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM fact_finance
    UNION ALL
    SELECT 'fact_survey', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM fact_survey
    UNION ALL
    SELECT 'fact_web', unnest([UNPACK(typeof(COLUMNS(*)))]),
           unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM fact_web
)
SELECT table_name, row_count,
       count(kind) - count(content) AS null_cells,
       coalesce(sum(length(content)) FILTER (kind = 'VARCHAR'), 0)::BIGINT AS text_length,
       coalesce(sum(if(kind LIKE 'DECIMAL%', content, NULL)::DECIMAL(38, 2)), 0) AS decimal_total
FROM (${profile_row_counts}) LEFT JOIN cells USING (table_name)
GROUP BY ALL
