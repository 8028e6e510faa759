SELECT steam_appid, name, type, initial_price, release_date, score, recommendation,
    max(windows) OVER app AS windows, max(mac) OVER app AS mac, max(linux) OVER app AS linux, header_image
FROM used_details
WINDOW app AS (PARTITION BY steam_appid)
QUALIFY line_id = max(line_id) OVER app
