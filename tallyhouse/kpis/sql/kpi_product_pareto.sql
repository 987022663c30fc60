SELECT count(*) AS product_count,
       count(*) FILTER (is_top) AS top_products,
       100 * top_products / nullif(product_count, 0) AS top_pct,
       if(top_pct <= 20, 'MET', 'NOT_MET') AS status
FROM (${product_pareto_ranking})
