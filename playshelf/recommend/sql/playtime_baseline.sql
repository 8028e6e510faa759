WITH RECURSIVE fit AS (
    SELECT 0 AS step, user_id, appid, ln(1 + playtime) - avg(ln(1 + playtime)) OVER () AS residual,
        0::DOUBLE AS app_effect, 0::DOUBLE AS user_effect
    FROM inventory_ratings
    UNION ALL
    SELECT *, sum(residual - app_effect) OVER (PARTITION BY user_id) / (count(*) OVER (PARTITION BY user_id) + 5)
    FROM (
        SELECT step + 1, user_id, appid, residual,
            sum(residual - user_effect) OVER (PARTITION BY appid) / (count(*) OVER (PARTITION BY appid) + 5)
                AS app_effect
        FROM fit
        WHERE step < 10
    )
)
SELECT 'user' AS side, user_id AS id, count(*) AS ratings, exp(any_value(user_effect)) AS multiplier
FROM fit WHERE step = 10 GROUP BY user_id
UNION ALL
SELECT 'app', appid::VARCHAR, count(*), exp(any_value(app_effect))
FROM fit WHERE step = 10 GROUP BY appid
