-- One sound counter value for each user, app and moment.
SELECT user_id, appid, read_at, max(playtime_forever) AS counter
FROM playtime_readings
WHERE appid IS NOT NULL AND playtime_forever >= 0
GROUP BY user_id, appid, read_at
