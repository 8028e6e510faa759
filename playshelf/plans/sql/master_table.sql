SELECT app_table.*, coalesce(tags, []) AS tags FROM app_table LEFT JOIN tag_matrix USING (steam_appid)
