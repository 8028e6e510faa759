WITH newest AS (
    SELECT * FROM valid_inventories QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
), chosen AS (
    SELECT user_id, line_id AS chosen_line_id, count(*) AS ratings, sum(minutes)::BIGINT AS minutes
    FROM chosen_entries
    WHERE minutes > 0
    GROUP BY user_id, line_id
)
SELECT user_id, line_id AS last_line_id,
    CASE WHEN games IS NULL THEN 'private' WHEN len(games) = 0 THEN 'empty'
        WHEN line_id = chosen_line_id THEN 'playing' ELSE 'unplayed' END AS state,
    chosen_line_id, coalesce(ratings, 0) AS ratings, coalesce(minutes, 0) AS minutes
FROM newest
LEFT JOIN chosen USING (user_id)
