SELECT * EXCLUDE (seq, change_kind) FROM ${schema_changes} WHERE change_kind = 'added'
