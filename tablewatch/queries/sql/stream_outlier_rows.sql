WITH priced AS (SELECT *, loaded_at >= DATE '2025-03-01' AS is_new FROM shop_orders WHERE NOT isnan(amount)),
fences AS (
    SELECT product_id AS product, IF(grouping(product_id) = 1, 'table', 'product') AS basis,
           round(quantile_cont(amount, 0.25), 4) AS p25, round(quantile_cont(amount, 0.75), 4) AS p75,
           round(p25 - 1.5 * (p75 - p25), 6) AS lower_fence, round(p75 + 1.5 * (p75 - p25), 6) AS upper_fence
    FROM priced WHERE NOT is_new GROUP BY ROLLUP (product_id)
    HAVING grouping(product_id) = 1 OR (product_id IS NOT NULL AND count(*) >= 20)
)
SELECT DISTINCT order_id, product_id, amount, basis, lower_fence, upper_fence
FROM (SELECT *, IF(product_id IN (SELECT product FROM fences), product_id, NULL) AS judged_as FROM priced WHERE is_new)
JOIN fences ON product IS NOT DISTINCT FROM judged_as WHERE amount NOT BETWEEN lower_fence AND upper_fence
