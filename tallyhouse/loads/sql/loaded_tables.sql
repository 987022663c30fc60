-- The tables after a full refresh, as a list of common table expressions.
faults AS (${row_rule_violations}),
loaded_date AS (
    FROM dim_date
    WHERE date_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'dim_date')
    QUALIFY date_id = min(date_id) OVER (PARTITION BY calendar_date)
),
loaded_product AS (
    FROM dim_product
    WHERE product_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'dim_product')
    QUALIFY product_id = min(product_id) OVER (PARTITION BY sku)
),
loaded_customer AS (
    FROM dim_customer
    WHERE customer_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'dim_customer')
    QUALIFY customer_id = min(customer_id) OVER (PARTITION BY customer_code)
),
loaded_branch AS (
    FROM dim_branch
    WHERE branch_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'dim_branch')
    QUALIFY branch_id = min(branch_id) OVER (PARTITION BY branch_code)
),
loaded_employee AS (
    FROM dim_employee
    WHERE employee_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'dim_employee')
      AND home_branch_id IN (SELECT branch_id FROM loaded_branch)
    QUALIFY employee_id = min(employee_id) OVER (PARTITION BY employee_code)
),
loaded_channel AS (
    FROM dim_channel
    WHERE channel_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'dim_channel')
    QUALIFY channel_id = min(channel_id) OVER (PARTITION BY channel_code)
),
loaded_status AS (
    FROM dim_status
    WHERE status_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'dim_status')
    QUALIFY status_id = min(status_id) OVER (PARTITION BY status_code)
),
loaded_sales AS (
    FROM fact_sales
    WHERE sale_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'fact_sales')
      AND sale_date_id IN (SELECT date_id FROM loaded_date)
      AND order_date_id IN (SELECT date_id FROM loaded_date)
      AND (delivery_date_id IS NULL OR delivery_date_id IN (SELECT date_id FROM loaded_date))
      AND product_id IN (SELECT product_id FROM loaded_product)
      AND customer_id IN (SELECT customer_id FROM loaded_customer)
      AND branch_id IN (SELECT branch_id FROM loaded_branch)
      AND (employee_id IS NULL OR employee_id IN (SELECT employee_id FROM loaded_employee))
      AND channel_id IN (SELECT channel_id FROM loaded_channel)
      AND status_id IN (SELECT status_id FROM loaded_status)
    QUALIFY sale_id = min(sale_id) OVER (PARTITION BY order_number)
),
loaded_finance AS (
    SELECT DISTINCT *
    FROM fact_finance SEMI JOIN loaded_date USING (date_id) SEMI JOIN loaded_branch USING (branch_id)
),
loaded_survey AS (
    FROM fact_survey
    SEMI JOIN loaded_date USING (date_id)
    SEMI JOIN loaded_branch USING (branch_id)
    SEMI JOIN loaded_customer USING (customer_id)
    WHERE survey_id NOT IN (SELECT row_id FROM faults WHERE table_name = 'fact_survey')
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM loaded_product))
),
loaded_web AS (
    SELECT DISTINCT *
    FROM fact_web SEMI JOIN loaded_date USING (date_id) SEMI JOIN loaded_channel USING (channel_id)
)
