WITH pieces AS (
    SELECT piece_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS body
    FROM app_directory
)
SELECT piece_id, body IS NOT NULL AS landed,
    len(list_distinct([try_cast(key AS BIGINT) FOR key IN json_keys(body) IF regexp_full_match(key, '[0-9]{1,18}')]))
        AS apps,
    regexp_replace(body, '[\r\n]', ' ', 'g') AS document
FROM pieces
