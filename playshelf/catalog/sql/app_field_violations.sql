WITH winners AS (
    SELECT * FROM used_details QUALIFY line_id = max(line_id) OVER (PARTITION BY steam_appid)
)
SELECT steam_appid, 'name' AS field, 'too_long' AS problem, name AS value FROM winners WHERE length(name) > 500
UNION ALL SELECT steam_appid, 'type', 'too_long', type FROM winners WHERE length(type) > 15
UNION ALL SELECT steam_appid, 'header_image', 'too_long', header_image FROM winners WHERE length(header_image) > 100
UNION ALL SELECT steam_appid, 'steam_appid', 'out_of_range', steam_appid::VARCHAR FROM winners
    WHERE steam_appid NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT steam_appid, 'score', 'out_of_range', score::VARCHAR FROM winners
    WHERE score NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT steam_appid, 'recommendation', 'out_of_range', recommendation::VARCHAR FROM winners
    WHERE recommendation NOT BETWEEN -2147483648 AND 2147483647
UNION ALL SELECT steam_appid, 'release_date', 'unreadable', release_text FROM winners
    WHERE release_text IS NOT NULL AND release_date IS NULL
