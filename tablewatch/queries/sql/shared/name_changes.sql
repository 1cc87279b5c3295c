-- The differences between "names" and "baseline_names" in each of the caller's "pairs".
SELECT *, IF(change_kind = 'added', 'medium', 'critical') AS severity
FROM (SELECT *, 'added' AS change_kind, 4 AS detector, unnest(names) AS column_name,
             generate_subscripts(names, 1) AS ordinal FROM pairs
      UNION ALL SELECT *, 'removed', 5, unnest(baseline_names), generate_subscripts(baseline_names, 1) FROM pairs)
WHERE list_contains(names, column_name) <> list_contains(baseline_names, column_name)
