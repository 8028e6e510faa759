SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY players DESC, minutes DESC, appid))::INT AS rank,
    appid, name, initial_price, players, minutes
FROM (SELECT appid, players, sum(minutes)::BIGINT AS minutes FROM read_plays GROUP BY appid, players)
JOIN app_table ON steam_appid = appid
JOIN app_tags USING (steam_appid)
WHERE type = 'game'
QUALIFY rank <= 10
