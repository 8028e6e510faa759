-- Each user and app that was read as played, with the app's number of players.
SELECT user_id, appid, minutes, count(*) OVER (PARTITION BY appid) AS players FROM read_holdings WHERE minutes > 0
