-- One row per value of the caller's "source", whose column "part" says which group each row belongs to.
WITH listed AS (
    SELECT part, [UNPACK(alias(COLUMNS(* EXCLUDE part)))] AS names, [UNPACK(typeof(COLUMNS(* EXCLUDE part)))] AS kinds,
           [UNPACK(CAST(COLUMNS(* EXCLUDE part) AS VARCHAR))] AS texts
    FROM source
)
SELECT part, CAST(ordinal AS INTEGER) AS ordinal, column_name,
       CASE WHEN kind NOT IN ('FLOAT', 'DOUBLE') THEN text
            WHEN text = '-0.0' THEN '0.0' WHEN text NOT LIKE '%nan' THEN text END AS value_text,
       CASE WHEN kind = 'FLOAT' THEN CAST(TRY_CAST(value_text AS FLOAT) AS DOUBLE)
            WHEN regexp_full_match(kind, 'DOUBLE|INTEGER|\w+INT|DECIMAL\(.*\)')
            THEN TRY_CAST(value_text AS DOUBLE) END AS x
FROM (SELECT part, unnest(names) AS column_name, unnest(kinds) AS kind, unnest(texts) AS text,
             generate_subscripts(names, 1) AS ordinal FROM listed)
