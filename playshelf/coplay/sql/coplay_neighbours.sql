SELECT appid,
    (row_number() OVER (PARTITION BY appid ORDER BY shared * shared / neighbour_players DESC, neighbour))::INT AS rank,
    neighbour, shared, shared / sqrt(players * neighbour_players) AS cosine
FROM shared_players
WHERE shared >= 2
QUALIFY rank <= 10
