-- The caller's "reports", which have "entries", with their rule-based explanation.
SELECT *, [coalesce(entry.desc, '') FOR entry IN entries IF entry.severity = 'critical'] AS critical,
       [coalesce(entry.desc, '') FOR entry IN entries IF entry.severity IS DISTINCT FROM 'critical'] AS other,
       concat_ws(E'\n\n', 'Findings for ' || dataset || '.' || table_name,
           'Critical findings (' || nullif(len(critical), 0) || E'):\n- ' || array_to_string(critical, E'\n- '),
           'Other findings (' || nullif(len(other), 0) || E'):\n- ' || array_to_string(other, E'\n- '),
           concat_ws(E'\n', 'What to do next:',
               '1. Compare the latest load with the one before it, and rerun it if it was partial or repeated.',
               '2. Ask the owner of the source whether its format or meaning has changed.',
               '3. Warn the teams that read this table until a check comes back clean.')) AS explanation
FROM reports
