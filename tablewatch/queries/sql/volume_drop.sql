SELECT * EXCLUDE verdict FROM ${volume_drift_by_day} WHERE ratio < 0.7
