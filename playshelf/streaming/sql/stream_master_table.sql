SELECT steam_appid, name, type, initial_price, tags, tagged_at
FROM master_table
LEFT JOIN (SELECT steam_appid, min(run_at) AS tagged_at FROM landed_tags GROUP BY steam_appid) USING (steam_appid)
