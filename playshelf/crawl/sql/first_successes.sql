-- The first good answer of each fetch within five attempts.
SELECT kind, app_id, attempt, tried_at, payload
FROM fetch_attempts
WHERE attempt <= 5 AND payload IS NOT NULL AND (kind <> 'details' OR json_valid(payload))
QUALIFY row_number() OVER (PARTITION BY kind, app_id ORDER BY attempt, attempt_id) = 1
