WITH delivered AS (
    SELECT * REPLACE (IF(isnan(amount), NULL, amount) AS amount), CAST(loaded_at AS DATE) AS load_dt FROM shop_orders
),
passed AS (
    SELECT load_dt FROM delivered GROUP BY load_dt
    HAVING round_even((count(*) - least(count(customer_id), count(product_id), count(amount), count(created_at)))
                      * 1e4 / count(*), 0) < 2000
)
SELECT order_id, status, amount, loaded_at, min(loaded_at) OVER (PARTITION BY order_id) AS first_loaded_at
FROM delivered JOIN passed USING (load_dt) WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY loaded_at DESC, status DESC NULLS LAST, amount DESC NULLS LAST) = 1
