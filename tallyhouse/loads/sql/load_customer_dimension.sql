SELECT *, TIMESTAMP '2025-11-20' AS created_at, TIMESTAMP '2025-11-20' AS modified_at
FROM dim_customer
WHERE (length(customer_code) > 20 OR length(customer_name) > 200 OR length(customer_type) > 50
       OR length(segment) > 50 OR length(customer_city) > 100 OR length(customer_region) > 100)
      IS NOT TRUE
QUALIFY customer_id = min(customer_id) OVER (PARTITION BY customer_code)
