SELECT sales_channel, count(*) AS row_count, count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER (quantity NOT BETWEEN 1 AND 100) AS bad_quantities,
       count(customer_id) FILTER (NOT EXISTS (FROM shop_customers AS c WHERE c.customer_id = o.customer_id))
           AS unknown_customers
FROM shop_orders AS o GROUP BY sales_channel
