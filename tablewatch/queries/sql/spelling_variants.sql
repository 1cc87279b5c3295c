WITH counts AS (
    SELECT part AS table_name, column_name, value_text AS value, count(*) AS frequency
    FROM ${watched_cells} WHERE value_text IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, value, frequency, first(value) OVER alike AS usual_value,
       first(frequency) OVER alike AS usual_frequency
FROM counts JOIN ${columns} USING (table_name, column_name) WHERE type_family = 'string'
WINDOW alike AS (PARTITION BY table_name, column_name, lower(trim(value, E' \t\r\n')) ORDER BY frequency DESC, value)
QUALIFY value <> usual_value
