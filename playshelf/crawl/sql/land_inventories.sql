WITH entries AS (
    SELECT user_id, try_cast(regexp_extract(unnest(games) -> '$.playtime_forever', '^\d+$') AS BIGINT) AS minutes
    FROM deciding_responses
), totals AS (
    SELECT user_id, sum(minutes)::BIGINT AS minutes FROM entries GROUP BY user_id
)
SELECT user_id, len(games) AS entries, CASE WHEN games IS NOT NULL THEN coalesce(minutes, 0) END AS minutes
FROM (SELECT user_id, unnest(range(lines)) FROM user_id_list)
JOIN deciding_responses USING (user_id)
LEFT JOIN totals USING (user_id)
