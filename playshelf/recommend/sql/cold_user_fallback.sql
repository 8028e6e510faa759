SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY players DESC, appid))::INT AS rank, appid, players
FROM (SELECT user_id FROM user_id_list ANTI JOIN inventory_ratings USING (user_id)) cold,
LATERAL (
    SELECT appid, players
    FROM (SELECT appid, count(DISTINCT user_id) AS players FROM inventory_ratings GROUP BY appid)
    WHERE appid NOT IN (SELECT appid FROM inventory_entries owned WHERE owned.user_id = cold.user_id)
    ORDER BY players DESC, appid
    LIMIT 10
)
