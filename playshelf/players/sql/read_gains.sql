-- Each reading that passes the highest earlier value of its user and app, with the excess.
SELECT user_id, appid, date_trunc('week', make_timestamp(epoch_us(read_at)))::DATE AS week_start,
    counter - max(counter) OVER earlier AS gain
FROM read_counters
WINDOW earlier AS (PARTITION BY user_id, appid ORDER BY read_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY gain > 0
