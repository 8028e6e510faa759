WITH steps AS (
    SELECT user_id, appid, counter - lag(counter) OVER pair AS rise,
        (epoch_us(read_at) - epoch_us(lag(read_at) OVER pair)) / 60000000 + 1 AS allowed
    FROM read_counters
    WINDOW pair AS (PARTITION BY user_id, appid ORDER BY read_at)
)
SELECT user_id, count(rise) AS steps, count(*) FILTER (rise > allowed) AS too_fast, count(*) FILTER (rise < 0) AS drops,
    count(DISTINCT appid) FILTER (rise > allowed OR rise < 0) AS apps
FROM steps
GROUP BY user_id
HAVING apps > 0
