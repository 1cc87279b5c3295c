-- The caller's "exact" statistics to four places.
SELECT * EXCLUDE (null_rate, mean, std, min_val, max_val, p25, p75),
       round_even(COLUMNS(['null_rate', 'mean', 'std', 'min_val', 'max_val', 'p25', 'p75']) * 1e4, 0) / 1e4
FROM exact
