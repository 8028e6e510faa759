SELECT * EXCLUDE (row_id) FROM stored_apps
UNION ALL SELECT * FROM app_table
