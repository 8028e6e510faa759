WITH steps AS (
    SELECT line_id, user_id, run_at, lag(line_id) OVER (PARTITION BY user_id ORDER BY line_id) AS previous
    FROM valid_inventories
    WHERE games IS NOT NULL
), libraries AS (
    SELECT line_id, appid, max(minutes) AS minutes FROM inventory_entries GROUP BY ALL
), earlier AS (
    SELECT steps.line_id, appid, minutes AS minutes_before FROM steps JOIN libraries ON libraries.line_id = previous
)
SELECT line_id, appid, user_id, run_at,
    CASE WHEN minutes_before IS NULL THEN 'added' WHEN minutes IS NULL THEN 'removed'
        WHEN minutes > minutes_before THEN 'played' ELSE 'lowered' END AS change,
    minutes_before, minutes AS minutes_after
FROM earlier
FULL JOIN libraries USING (line_id, appid)
JOIN steps USING (line_id)
WHERE previous IS NOT NULL AND minutes_before IS DISTINCT FROM minutes
