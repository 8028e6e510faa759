SELECT user_id, appid, first_seen, run_at AS priced_at, initial_price
FROM (SELECT * FROM read_holdings QUALIFY first_seen > min(first_seen) OVER (PARTITION BY user_id))
LEFT JOIN used_details ON steam_appid = appid AND run_at <= first_seen
QUALIFY row_number() OVER (PARTITION BY user_id, appid ORDER BY run_at DESC, line_id DESC) = 1
