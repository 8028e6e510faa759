-- Within one unbroken period, a run's overall number and its number among equal values rise together.
WITH runs AS (
    SELECT * FROM used_details QUALIFY line_id = max(line_id) OVER (PARTITION BY steam_appid, run_at)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY steam_appid ORDER BY run_at)
        - row_number() OVER (PARTITION BY steam_appid, name, initial_price, score ORDER BY run_at) AS island
    FROM runs
), periods AS (
    SELECT steam_appid, name, initial_price, score, island, min(run_at) AS valid_from, count(*) AS runs
    FROM islands
    GROUP BY ALL
)
SELECT steam_appid, (row_number() OVER app)::INT AS version, name, initial_price, score, valid_from,
    lead(valid_from) OVER app AS valid_to, runs
FROM periods
WINDOW app AS (PARTITION BY steam_appid ORDER BY valid_from)
