SELECT appid, coalesce(in_directory, false) AS in_directory, coalesce(in_app_table, false) AS in_app_table,
    coalesce(tags, 0) AS tags, coalesce(players, 0) AS players
FROM (SELECT app_id AS appid, true AS in_directory FROM directory_entries)
FULL JOIN (SELECT steam_appid AS appid, true AS in_app_table FROM app_table) USING (appid)
FULL JOIN (SELECT steam_appid AS appid, count(*) AS tags FROM app_tags GROUP BY ALL) USING (appid)
FULL JOIN (SELECT appid, count(DISTINCT user_id) AS players FROM inventory_ratings GROUP BY ALL) USING (appid)
