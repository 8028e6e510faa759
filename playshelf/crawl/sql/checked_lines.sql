-- Every line of the three landings with its key, its value and the first rule it breaks.
WITH lines AS (
    SELECT 'inventories' AS source, * FROM inventory_lines
    UNION ALL SELECT 'details', * FROM detail_lines
    UNION ALL SELECT 'pages', * FROM page_lines
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS document FROM lines
), keyed AS (
    SELECT *, json_keys(document)[1] AS key, json_extract(document, '$.*')[1] AS value FROM parsed
)
SELECT source, line_id, run_at, raw_line, key, value,
    CASE
        WHEN regexp_full_match(raw_line, '[ \t\r\n\f\v]*') THEN 'blank'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) = 'NULL' THEN 'null_line'
        WHEN json_type(document) <> 'OBJECT' OR len(json_keys(document)) <> 1 THEN 'not_single_key'
        WHEN key = '' OR (source <> 'inventories' AND NOT regexp_full_match(key, '[0-9]{1,18}')) THEN 'bad_key'
        WHEN source = 'inventories' AND coalesce(json_type(value), 'NULL') NOT IN ('ARRAY', 'NULL') THEN 'bad_value'
        WHEN source = 'details' AND coalesce(json_type(value), 'NULL') <> 'OBJECT' THEN 'bad_value'
        WHEN source = 'pages' AND coalesce(json_type(value), 'NULL') <> 'VARCHAR' THEN 'bad_value'
        WHEN source = 'details' AND (value -> '$.success') = 'true'
            AND try_cast(regexp_extract(value -> '$.data.steam_appid', '^-?\d+$') AS BIGINT) IS NULL THEN 'no_app_id'
    END AS reason
FROM keyed
