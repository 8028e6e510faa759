SELECT DISTINCT steam_appid, tag FROM landed_tags
