WITH RECURSIVE accounts AS (
    SELECT customer_id, registered_on,
           nullif(lower(regexp_replace(trim(COLUMNS('customer_(code|name|city)'), ' '),
                                       ' +', ' ', 'g')), '') AS "\0"
    FROM dim_customer
), links (one, other) AS (
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (customer_code)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (customer_name, customer_city, registered_on)
), reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
), purchases (member, gross) AS (
    SELECT customer_id, sum(unit_price * quantity::BIGINT) FROM fact_sales GROUP BY ALL
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size,
       coalesce(sum(gross), 0) AS group_gross_sales
FROM reached LEFT JOIN purchases USING (member)
GROUP BY ALL
