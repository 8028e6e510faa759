-- Every entry of a good line that names an app; minutes are 0 unless it was played.
WITH entries AS (
    SELECT line_id, run_at, user_id,
        try_cast(regexp_extract(entry -> '$.appid', '^-?\d+$') AS BIGINT) AS appid,
        coalesce(try_cast(regexp_extract(entry -> '$.playtime_forever', '^\d+$') AS BIGINT), 0) AS minutes
    FROM (SELECT line_id, run_at, user_id, unnest(games) AS entry FROM valid_inventories)
)
SELECT * FROM entries WHERE appid IS NOT NULL
