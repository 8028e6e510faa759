WITH runs AS (
    SELECT * FROM used_details QUALIFY line_id = max(line_id) OVER (PARTITION BY steam_appid, run_at)
), changes AS (
    SELECT steam_appid AS appid, run_at AS changed_at,
        lag(initial_price) OVER (PARTITION BY steam_appid ORDER BY run_at) AS old_price, initial_price AS new_price
    FROM runs
    WHERE initial_price >= 0
    QUALIFY old_price <> new_price
), compared AS (
    SELECT changes.*, floor((epoch_us(first_seen) - epoch_us(changed_at)) / (7 * 86400e6)) AS weeks_later
    FROM changes
    LEFT JOIN acquisition_prices USING (appid)
), watched AS (
    SELECT coalesce(epoch_us(min(read_at)), 0) AS since, coalesce(epoch_us(max(read_at)), 0) AS until
    FROM playtime_readings
    WHERE appid IS NOT NULL
)
SELECT appid, changed_at, old_price, new_price,
    count(*) FILTER (weeks_later = -1) AS acquired_before, count(*) FILTER (weeks_later = 0) AS acquired_after,
    greatest(least(epoch_us(changed_at), until) - greatest(epoch_us(changed_at) - 604800000000, since), 0) / 86400e6
        AS days_before,
    greatest(least(epoch_us(changed_at) + 604800000000, until) - greatest(epoch_us(changed_at), since), 0) / 86400e6
        AS days_after
FROM compared, watched
GROUP BY ALL
