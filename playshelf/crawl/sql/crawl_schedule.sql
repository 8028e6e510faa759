WITH numbered AS (
    SELECT kind, app_id, row_number() OVER (PARTITION BY kind ORDER BY owners DESC NULLS LAST, app_id) - 1 AS number
    FROM fetch_worklist
    JOIN directory_entries USING (app_id)
), dealt AS (
    SELECT kind, app_id, (number % 8)::INT AS crawler, number // 8 + 1 AS position,
        CASE WHEN position % 200 = 0 THEN if(kind = 'details', 300000, 10000) ELSE if(kind = 'details', 500, 1000) END
            AS wait
    FROM numbered
)
SELECT kind, app_id,
    if(kind = 'details', 'https://mirror.example.com/details/', 'https://mirror.example.org/page/') || app_id AS url,
    crawler, position, (sum(wait) OVER (PARTITION BY crawler ORDER BY kind, position) - wait)::BIGINT AS start_ms
FROM dealt
