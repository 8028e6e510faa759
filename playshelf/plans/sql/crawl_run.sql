SELECT *, requested - landed AS dropped
FROM (
    SELECT 'inventories' AS stage, (SELECT coalesce(sum(lines), 0)::BIGINT FROM user_id_list) AS requested,
        count(*) AS landed, count(*) - count(entries) AS landed_null
    FROM land_inventories
    UNION ALL
    SELECT 'details', (SELECT count(*) FROM directory_entries), count(*), count(*) FILTER (json_type(line) = 'NULL')
    FROM land_app_details
    UNION ALL
    SELECT 'pages', (SELECT count(*) FROM directory_entries), count(*), 0 FROM land_app_pages
)
