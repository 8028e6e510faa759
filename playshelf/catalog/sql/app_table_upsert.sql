WITH stored AS (
    SELECT * EXCLUDE (row_id) FROM stored_apps
    WHERE steam_appid IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY steam_appid)
), same AS (
    SELECT * FROM stored INTERSECT SELECT * FROM app_table
)
SELECT *,
    CASE WHEN steam_appid IN (SELECT steam_appid FROM same) THEN 'unchanged'
        WHEN steam_appid IN (SELECT steam_appid FROM stored) THEN 'updated' ELSE 'inserted' END AS action
FROM app_table
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN app_table USING (steam_appid)
