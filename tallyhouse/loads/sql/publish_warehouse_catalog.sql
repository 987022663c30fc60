SELECT table_name AS object_name, 'TABLE' AS object_kind, row_count,
       if(table_name = 'dim_date', NULL, row_count) AS created_rows,
       if(table_name LIKE 'fact%', NULL, created_rows) AS modified_rows,
       if(table_name = 'fact_sales',
          (SELECT sum((unit_price - unit_discount) * quantity::BIGINT) FROM fact_sales),
          NULL) AS net_sales
FROM (${profile_row_counts})
UNION ALL
SELECT 'view_sales_by_category', 'VIEW', count(*), NULL, NULL, sum(net_sales)
FROM (${view_sales_by_category})
UNION ALL
SELECT 'view_branch_metrics', 'VIEW', count(*), NULL, NULL, sum(net_sales)
FROM (${view_branch_metrics})
