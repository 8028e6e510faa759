WITH offers AS (
    SELECT user_id, steam_appid AS appid, tag, recommendation
    FROM user_top_tags
    JOIN app_tags USING (tag)
    JOIN app_table USING (steam_appid)
    WHERE rank = 1 AND type = 'game'
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY recommendation DESC NULLS LAST, appid))::INT AS rank,
    appid, tag, recommendation
FROM offers
ANTI JOIN chosen_entries USING (user_id, appid)
QUALIFY rank <= 10
