SELECT printf('%d rows arrived, %s the %d-day mean of %.0f.', rows_on_day,
              CASE verdict WHEN 'drop' THEN printf('%.0f%% short of', (1 - ratio) * 100)
                           WHEN 'spike' THEN printf('%.1f times', ratio) END, lookback_days, mean_rows)
