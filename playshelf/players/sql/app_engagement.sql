SELECT appid, name, count(*) AS owners, count(*) FILTER (minutes > 0) AS players,
    coalesce(sum(minutes) FILTER (minutes > 0), 0)::BIGINT AS total_minutes,
    median(minutes) FILTER (minutes > 0) AS median_minutes
FROM read_holdings
LEFT JOIN app_table ON steam_appid = appid
GROUP BY appid, name
