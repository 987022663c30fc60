WITH products AS (
    SELECT product_id,
           sum(unit_price * quantity::BIGINT - unit_discount) AS net_sales,
           sum(quantity)::BIGINT AS units
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE product_active
    GROUP BY ALL
), scores AS (
    SELECT product_id, sum(product_score) / count(*) AS mean_score
    FROM fact_survey
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT products.*,
       row_number() OVER (ORDER BY net_sales DESC NULLS LAST, product_id) AS sales_rank,
       if(net_sales IS NULL, NULL,
          (sum(net_sales) OVER (ORDER BY net_sales DESC))::DOUBLE
              / nullif(sum(net_sales) OVER (), 0)::DOUBLE) AS cumulative_share,
       coalesce(cumulative_share <= 0.8, false) AS is_top,
       mean_score
FROM products LEFT JOIN scores USING (product_id)
