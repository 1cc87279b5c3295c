WITH usable AS (
    SELECT order_id, loaded_at, sales_channel, loaded_at >= DATE '2025-03-01' AS is_new,
           ln(quantity) AS x, ln(amount) AS y, ln(1 + CAST(discount AS DOUBLE)) AS z
    FROM shop_orders WHERE quantity > 0 AND amount > 0 AND isfinite(amount) AND discount >= 0
),
models AS (
    SELECT sales_channel AS channel, avg(x) AS mx, avg(y) AS my, avg(z) AS mz, var_samp(x) AS a, covar_samp(x, y) AS b,
           covar_samp(x, z) AS c, var_samp(y) AS d, covar_samp(y, z) AS e, var_samp(z) AS f,
           a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d) AS determinant
    FROM usable WHERE NOT is_new GROUP BY sales_channel HAVING count(*) >= 30 AND determinant >= 1e-12
),
centred AS (
    SELECT *, x - mx AS u, y - my AS v, z - mz AS w
    FROM usable LEFT JOIN models ON sales_channel IS NOT DISTINCT FROM channel WHERE is_new
)
SELECT order_id, loaded_at, sales_channel,
       sqrt((u * u * (d * f - e * e) + v * v * (a * f - c * c) + w * w * (a * d - b * b) + 2 * u * v * (c * e - b * f)
             + 2 * u * w * (b * e - c * d) + 2 * v * w * (b * c - a * e)) / determinant) AS distance,
       coalesce(distance > 3, false) AS is_outlier
FROM centred
