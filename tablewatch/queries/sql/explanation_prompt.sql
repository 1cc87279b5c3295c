SELECT dataset, table_name, run_id, created_at, CAST(len(entries) AS INTEGER) AS finding_count,
       array_to_string([concat(n, '. ', upper(entry.severity), ': ', entry.desc) FOR entry, n IN entries], E'\n')
           AS finding_lines,
       concat(E'You look after a data warehouse and advise the engineer on call.\nThe check of ', dataset, '.', table_name,
              ' in run ', run_id, ' has ', finding_count, E' finding(s):\n', finding_lines, E'\n\n',
              'Give a short summary, the likely causes and the fixes you would try first, all within 200 words.') AS prompt
FROM ${parsed_records} WHERE len(entries) > 0
