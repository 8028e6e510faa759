WITH pieces AS (
    SELECT piece_id, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM app_directory
), mentions AS (
    SELECT piece_id, unnest(json_keys(document)) AS key, unnest(json_extract(document, '$.*')) AS value,
        generate_subscripts(json_keys(document), 1) AS position
    FROM pieces
)
SELECT key::BIGINT AS app_id, piece_id,
    try_cast(regexp_extract(value -> '$.owners', '^-?\d+$') AS BIGINT) AS owners,
    nullif(value::VARCHAR, 'null') AS stats_json
FROM mentions
WHERE regexp_full_match(key, '[0-9]{1,18}')
QUALIFY row_number() OVER (PARTITION BY key::BIGINT ORDER BY piece_id DESC, position DESC) = 1
