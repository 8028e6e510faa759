WITH votes AS (
    SELECT user_id, neighbour AS appid, appid AS played, round(cosine * 1000000)::BIGINT AS weight
    FROM read_plays
    JOIN coplay_neighbours USING (appid)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, appid))::INT AS rank, appid,
    sum(weight)::BIGINT AS points, first(played ORDER BY weight DESC, played) AS because_of
FROM votes
ANTI JOIN read_holdings USING (user_id, appid)
GROUP BY user_id, appid
QUALIFY rank <= 10
