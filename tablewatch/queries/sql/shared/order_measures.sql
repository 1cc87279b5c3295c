SELECT *, CAST(created_at AS DATE) AS dt, unnest(['quantity', 'amount', 'discount']) AS column_name,
       unnest([CAST(quantity AS DOUBLE), IF(isnan(amount), NULL, amount + 0), CAST(discount AS DOUBLE)]) AS x
FROM shop_orders
