SELECT app_id, attempt, coalesce(payload, 'null') AS line
FROM directory_entries
LEFT JOIN (SELECT * FROM first_successes WHERE kind = 'details') USING (app_id)
