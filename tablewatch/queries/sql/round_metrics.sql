SELECT table_name, column_name, null_rate, mean, std, min_val, max_val, p25, p75 FROM ${table_profile}
