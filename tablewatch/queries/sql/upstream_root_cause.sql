WITH RECURSIVE failing AS (
    SELECT DISTINCT CAST(created_at AS DATE) AS dt, [dataset, table_name] AS node FROM dq_audit_log WHERE critical_count > 0
),
edges AS MATERIALIZED (
    SELECT DISTINCT s.dt, s.node AS source, t.node AS target
    FROM table_lineage JOIN failing AS s ON s.node = [source_dataset, source_table]
    JOIN failing AS t ON t.node = [dataset, table_name] AND t.dt = s.dt WHERE s.node <> t.node
),
paths(dt, root, node, hops) USING KEY (dt, root, node) AS (
    SELECT f.dt, node, node, 0 FROM failing AS f ANTI JOIN edges AS e ON e.dt = f.dt AND target = node
    UNION ALL
    SELECT DISTINCT p.dt, p.root, target, p.hops + 1 FROM paths AS p JOIN edges AS e ON e.dt = p.dt AND source = p.node
    ANTI JOIN recurring.paths AS seen ON seen.dt = p.dt AND seen.root = p.root AND seen.node = target
)
SELECT dt, node[1] AS dataset, node[2] AS table_name, count(root) AS root_count,
       first(root[1] ORDER BY hops, root) AS root_dataset, first(root[2] ORDER BY hops, root) AS root_table,
       min(hops) AS hops
FROM failing LEFT JOIN paths USING (dt, node) GROUP BY dt, node
