WITH wanted AS (
    SELECT 'details' AS kind, 'details' AS source, app_id, 'https://store.example.com/api/details?ids=' || app_id AS url
    FROM directory_entries
    UNION ALL SELECT 'page', 'pages', app_id, 'https://stats.example.org/app/' || app_id FROM directory_entries
), landed AS (
    SELECT source, try_cast(key AS BIGINT) AS app_id FROM checked_lines WHERE reason IS NULL OR reason = 'no_app_id'
)
SELECT kind, app_id, url FROM wanted ANTI JOIN landed USING (source, app_id)
