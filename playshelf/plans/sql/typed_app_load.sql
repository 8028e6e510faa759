SELECT steam_appid::INT AS steam_appid, name, type, initial_price::FLOAT AS initial_price,
    release_date::VARCHAR AS release_date, score::INT AS score, recommendation::INT AS recommendation,
    windows = 1 AS windows, mac = 1 AS mac, linux = 1 AS linux, header_image
FROM app_table
WHERE steam_appid NOT IN (SELECT steam_appid FROM app_field_violations WHERE problem <> 'unreadable')
