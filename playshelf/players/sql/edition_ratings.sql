SELECT user_id, coalesce(canonical_id, edition) AS appid, sum(playtime)::BIGINT AS playtime, count(*) AS editions
FROM (SELECT user_id, appid AS edition, max(playtime) AS playtime FROM inventory_ratings GROUP BY ALL)
LEFT JOIN app_alias_resolution ON requested_id = edition
GROUP BY ALL
