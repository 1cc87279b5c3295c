SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name, data_type,
       CASE WHEN data_type LIKE '%[]' THEN 'array' WHEN data_type LIKE 'STRUCT%' THEN 'record'
            WHEN data_type LIKE '%INT%' THEN 'integer' WHEN data_type IN ('FLOAT', 'DOUBLE') THEN 'float'
            WHEN data_type LIKE 'DECIMAL%' THEN 'decimal' WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BLOB' THEN 'bytes'
            ELSE lower(data_type) END AS type_family,
       type_family IN ('integer', 'float', 'decimal') AS is_numeric
FROM information_schema.columns
