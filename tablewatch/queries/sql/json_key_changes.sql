WITH objects AS (
    SELECT CAST(created_at AS DATE) AS dt, list_distinct(json_keys(document)) AS names
    FROM (SELECT created_at, IF(json_valid(extras), extras, 'null') AS document FROM shop_orders)
    WHERE created_at IS NOT NULL AND json_type(document) = 'OBJECT'
),
pairs AS (
    SELECT *, lag(dt) OVER (ORDER BY dt) AS baseline_dt, lag(names) OVER (ORDER BY dt) AS baseline_names
    FROM (SELECT dt, list_distinct(flatten(list(names))) AS names FROM objects GROUP BY dt)
),
members AS (SELECT dt AS day, unnest(names) AS member_name FROM objects)
SELECT dt, baseline_dt, member_name, change_kind, severity, count(*) AS row_count
FROM ${name_changes} JOIN members ON member_name = column_name AND day = IF(change_kind = 'added', dt, baseline_dt)
GROUP BY ALL
