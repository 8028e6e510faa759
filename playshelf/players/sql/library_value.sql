WITH newest AS (
    SELECT user_id, max(line_id) AS line_id FROM valid_inventories WHERE games IS NOT NULL GROUP BY user_id
), owned AS (
    SELECT line_id, appid, max(minutes) = 0 AS idle FROM inventory_entries GROUP BY line_id, appid
), prices AS (
    SELECT steam_appid AS appid, round(initial_price * 100)::BIGINT AS cents FROM app_table WHERE initial_price >= 0
)
SELECT user_id, count(appid) AS owned, count(appid) FILTER (idle) AS unplayed, count(appid) - count(cents) AS unpriced,
    coalesce(sum(cents), 0)::BIGINT AS value_cents, coalesce(sum(cents) FILTER (idle), 0)::BIGINT AS unplayed_cents
FROM newest
LEFT JOIN owned USING (line_id)
LEFT JOIN prices USING (appid)
GROUP BY user_id
