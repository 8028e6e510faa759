WITH kept AS (
    SELECT 'inventories' AS source, max(line_id) AS line_id FROM valid_inventories GROUP BY user_id
    UNION SELECT 'inventories', line_id FROM chosen_entries
    UNION SELECT source, max(line_id) FROM checked_lines
        WHERE source <> 'inventories' AND (reason IS NULL OR reason = 'no_app_id') GROUP BY source, try_cast(key AS BIGINT)
    UNION SELECT 'details', max(line_id) FROM used_details GROUP BY requested_id
    UNION SELECT 'details', max(line_id) FROM used_details GROUP BY steam_appid
    UNION SELECT 'details', max(line_id) FROM used_details WHERE windows = 1 GROUP BY steam_appid
    UNION SELECT 'details', max(line_id) FROM used_details WHERE mac = 1 GROUP BY steam_appid
    UNION SELECT 'details', max(line_id) FROM used_details WHERE linux = 1 GROUP BY steam_appid
    UNION SELECT 'pages', max(line_id) FROM landed_tags GROUP BY steam_appid, tag
)
SELECT source, line_id, run_at, raw_line FROM checked_lines JOIN kept USING (source, line_id)
