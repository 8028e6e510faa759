WITH calls AS (
    SELECT DISTINCT attempt_id, worker, attempt, tried_at FROM fetch_attempts WHERE kind = 'details'
), loads AS (
    SELECT *, count(*) OVER (PARTITION BY worker ORDER BY epoch_us(tried_at) RANGE 299999999 PRECEDING) AS busy
    FROM calls
)
SELECT worker, count(*) AS calls, count(*) FILTER (attempt > 1) AS retries, max(busy) AS peak_load,
    first(tried_at ORDER BY busy DESC, tried_at) AS peak_at, count(*) FILTER (busy > 200) AS calls_over_limit
FROM loads
GROUP BY worker
