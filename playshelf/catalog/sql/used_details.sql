-- The app columns of every successful details line.
WITH answers AS (
    SELECT line_id, run_at, key::BIGINT AS requested_id, (value -> '$.data') AS data
    FROM checked_lines
    WHERE source = 'details' AND reason IS NULL AND (value -> '$.success') = 'true'
), fields AS (
    SELECT line_id, run_at, requested_id, (data ->> '$.steam_appid')::BIGINT AS steam_appid,
        CASE WHEN json_type(data, '$.name') = 'VARCHAR' THEN nullif(data ->> '$.name', '') END AS name,
        CASE WHEN json_type(data, '$.type') = 'VARCHAR' THEN nullif(data ->> '$.type', '') END AS type,
        CASE WHEN (data -> '$.is_free') = 'true' THEN 0
            ELSE try_cast(regexp_extract(data -> '$.price_overview.initial', '^-?\d+$') AS BIGINT) END AS cents,
        CASE WHEN (data -> '$.release_date.coming_soon') = 'false' AND json_type(data, '$.release_date.date') = 'VARCHAR'
            THEN nullif(data ->> '$.release_date.date', '') END AS release_text,
        try_cast(regexp_extract(data -> '$.metacritic.score', '^-?\d+$') AS BIGINT) AS score,
        try_cast(regexp_extract(data -> '$.recommendations.total', '^-?\d+$') AS BIGINT) AS recommendation,
        coalesce((data -> '$.platforms.windows') = 'true', false)::INT AS windows,
        coalesce((data -> '$.platforms.mac') = 'true', false)::INT AS mac,
        coalesce((data -> '$.platforms.linux') = 'true', false)::INT AS linux,
        CASE WHEN json_type(data, '$.header_image') = 'VARCHAR' THEN nullif(data ->> '$.header_image', '') END
            AS header_image
    FROM answers
), squeezed AS (
    SELECT *, regexp_replace(release_text, '\s+', ' ', 'g') AS text FROM fields
)
SELECT * EXCLUDE (text), cents / 100 AS initial_price,
    CASE WHEN regexp_full_match(text, '[A-Za-z]{3} (\d{1,2}, )?\d{4}')
        THEN try_strptime(text, ['%b %d, %Y', '%b %Y'])::DATE END AS release_date
FROM squeezed
