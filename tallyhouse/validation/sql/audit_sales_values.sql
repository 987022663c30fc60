SELECT count(*) AS sale_count,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       sum(unit_price)::DOUBLE / count(unit_price) AS mean_price,
       min(unit_cost) AS min_cost, max(unit_cost) AS max_cost,
       sum(unit_cost)::DOUBLE / count(unit_cost) AS mean_cost,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       trunc(avg(quantity))::INTEGER AS mean_quantity,
       count(*) FILTER (unit_price < 0) AS negative_prices,
       count(*) FILTER (unit_cost < 0) AS negative_costs,
       count(*) FILTER (quantity < 0) AS negative_quantities,
       count(*) FILTER (unit_discount < 0) AS negative_discounts,
       count(*) FILTER (unit_discount > unit_price) AS excessive_discounts
FROM fact_sales
