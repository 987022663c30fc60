-- Every sale with its amounts and attributes; those of an unknown key are null.
SELECT s.order_number, s.customer_id, p.product_id, b.branch_id,
       sold.calendar_date, sold.cal_year, sold.cal_quarter, sold.cal_month,
       category, segment, branch_region, branch_active, channel_name, channel_type,
       delivered.calendar_date - ordered.calendar_date AS lead_days,
       coalesce(unit_price * quantity::BIGINT, 0)
           - coalesce(unit_discount * quantity::BIGINT, 0) AS billed,
       coalesce(unit_cost * quantity::BIGINT, 0) AS goods_cost
FROM fact_sales s
LEFT JOIN dim_date sold ON sold.date_id = s.sale_date_id
LEFT JOIN dim_date ordered ON ordered.date_id = s.order_date_id
LEFT JOIN dim_date delivered ON delivered.date_id = s.delivery_date_id
LEFT JOIN dim_product p ON p.product_id = s.product_id
LEFT JOIN dim_customer c ON c.customer_id = s.customer_id
LEFT JOIN dim_branch b ON b.branch_id = s.branch_id
LEFT JOIN dim_channel h ON h.channel_id = s.channel_id
