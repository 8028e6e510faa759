SELECT app_id, attempt, payload AS html
FROM directory_entries
JOIN first_successes USING (app_id)
WHERE kind = 'page'
