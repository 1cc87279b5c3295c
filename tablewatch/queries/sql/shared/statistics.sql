-- The unrounded profile of the caller's "cells".
SELECT part, ordinal, column_name, count(*) AS row_count, count(*) - count(value_text) AS null_count,
       null_count / row_count AS null_rate, count(DISTINCT value_text) AS cardinality,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_val, max(x) AS max_val,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.75) AS p75
FROM cells GROUP BY part, ordinal, column_name
