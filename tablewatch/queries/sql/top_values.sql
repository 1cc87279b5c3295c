SELECT table_name, column_name,
       CAST(row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value_text) AS INTEGER)
           AS value_rank,
       value_text, count(*) AS frequency
FROM (SELECT part AS table_name, * FROM ${watched_cells}) JOIN ${columns} USING (table_name, column_name)
WHERE value_text IS NOT NULL AND type_family IN ('string', 'integer', 'decimal', 'boolean', 'date')
GROUP BY table_name, column_name, value_text QUALIFY value_rank <= 5
