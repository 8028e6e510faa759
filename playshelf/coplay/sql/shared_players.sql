-- Every two games with a common player, in both directions.
SELECT a.appid, b.appid AS neighbour, a.players, b.players AS neighbour_players, count(*) AS shared
FROM read_plays a
JOIN read_plays b ON a.user_id = b.user_id AND a.appid <> b.appid
GROUP BY ALL
