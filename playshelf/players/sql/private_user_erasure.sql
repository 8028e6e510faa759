WITH last_lines AS (
    SELECT * FROM valid_inventories QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
), hidden AS (
    SELECT user_id FROM deciding_responses WHERE games IS NULL
    UNION ALL SELECT user_id FROM last_lines ANTI JOIN deciding_responses USING (user_id) WHERE games IS NULL
), traces AS (
    SELECT if(reason IS NULL, key, regexp_extract(raw_line, '"([^"]*)"', 1)) AS user_id, 'line' AS kind
    FROM checked_lines
    WHERE source = 'inventories'
    UNION ALL SELECT regexp_replace(user_id, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), 'response' FROM inventory_responses
    UNION ALL SELECT user_id, 'reading' FROM playtime_readings
)
SELECT user_id, count(*) FILTER (kind = 'line') AS lines, count(*) FILTER (kind = 'response') AS responses,
    count(*) FILTER (kind = 'reading') AS readings
FROM hidden
JOIN traces USING (user_id)
GROUP BY user_id
