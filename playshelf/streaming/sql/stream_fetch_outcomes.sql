WITH fetches AS (
    SELECT kind, app_id, count(DISTINCT attempt_id) AS tries, max(attempt) = 5 AS used_up
    FROM fetch_attempts
    WHERE attempt <= 5
    GROUP BY kind, app_id
)
SELECT kind, app_id, tries,
    CASE WHEN attempt IS NOT NULL THEN 'done' WHEN used_up THEN 'failed' ELSE 'pending' END AS state,
    attempt, tried_at AS done_at
FROM fetches
LEFT JOIN first_successes USING (kind, app_id)
