WITH products AS (
    SELECT p.product_id, p.category, coalesce(sum(billed), 0) AS sold
    FROM dim_product p LEFT JOIN (${sales_with_attributes}) s ON s.product_id = p.product_id
    GROUP BY ALL
), placed AS (
    SELECT *,
           rank() OVER (PARTITION BY grain, category ORDER BY sold DESC)
               <= count(*) OVER (PARTITION BY grain, category) // 5 AS is_top
    FROM (
        SELECT 'category' AS grain, category, sold FROM products
        UNION ALL
        SELECT 'total', NULL, sold FROM products
    )
)
SELECT grain, category,
       count(sold) AS product_count,
       count(*) FILTER (is_top) AS top_products,
       coalesce(sum(sold) FILTER (is_top), 0) AS top_sales,
       coalesce(sum(sold), 0) AS net_sales,
       coalesce(top_sales::DOUBLE / nullif(net_sales, 0)::DOUBLE, 0) AS top_share
FROM (FROM placed UNION ALL BY NAME SELECT 'total' AS grain)
GROUP BY grain, category
