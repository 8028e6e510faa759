SELECT *
FROM app_table
JOIN (SELECT steam_appid, max(line_id) AS line_id, count(*) AS lines FROM used_details GROUP BY ALL) USING (steam_appid)
