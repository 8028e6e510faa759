SELECT to_timestamp((floor(epoch_us(tried_at) / 60e6) - minutes_back) * 60) AS window_start, kind, count(*) AS calls,
    count(*) FILTER (attempt > 1) AS retries, count(*) - count(http_status) AS unanswered,
    count(*) FILTER (http_status >= 400) AS errors
FROM (SELECT DISTINCT attempt_id, kind, attempt, tried_at, http_status, unnest(range(5)) AS minutes_back
    FROM fetch_attempts)
GROUP BY window_start, kind
