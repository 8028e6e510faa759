SELECT steam_appid, list(tag ORDER BY tag) AS tags,
    ((SELECT count(DISTINCT tag) FROM app_tags) - count(*))::INT AS empty_cells
FROM app_tags
GROUP BY steam_appid
