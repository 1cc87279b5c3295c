WITH RECURSIVE origins AS (
    SELECT [dataset, table_name] AS origin, count(DISTINCT column_name) AS removed_columns
    FROM ${schema_columns_removed} GROUP BY ALL
),
paths(origin, node, hops) USING KEY (origin, node) AS (
    SELECT origin, origin, 0 FROM origins
    UNION ALL
    SELECT DISTINCT p.origin, [dataset, table_name], p.hops + 1
    FROM paths AS p JOIN table_lineage ON source_dataset = p.node[1] AND source_table = p.node[2]
    ANTI JOIN recurring.paths AS seen ON seen.origin = p.origin AND seen.node = [dataset, table_name]
)
SELECT origin[1] AS origin_dataset, origin[2] AS origin_table, removed_columns, node[1] AS dataset,
       node[2] AS table_name, hops
FROM paths JOIN origins USING (origin) WHERE hops > 0
