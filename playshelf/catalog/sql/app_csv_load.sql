WITH records AS (
    SELECT unnest(regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+')[2:]) AS record FROM app_csv_files
), split AS (
    SELECT [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS cells
    FROM records
), typed AS (
    SELECT cells, [try_cast(regexp_extract(cell, '^(-?\d+)(\.0)?$', 1) AS BIGINT) FOR cell IN cells] AS numbers
    FROM split
    WHERE len(cells) = 11
)
SELECT numbers[1] AS steam_appid, cells[2] AS name, cells[3] AS type,
    try_cast(regexp_extract(cells[4], '^-?[\d.]+([eE][-+]?\d+)?$') AS DOUBLE) AS initial_price,
    try_cast(regexp_extract(cells[5], '^(\d{4}-\d\d-\d\d)( \d+:\d\d.*)?$', 1) AS DATE) AS release_date,
    numbers[6] AS score, numbers[7] AS recommendation, try_cast(numbers[8] AS INT) AS windows,
    try_cast(numbers[9] AS INT) AS mac, try_cast(numbers[10] AS INT) AS linux, cells[11] AS header_image
FROM typed
