-- The tags that each landed page gave its app.
-- Pages are cut into tags and text, and the box ends where its count of open divs returns to 0.
-- Only the three commonest entities are decoded here.
WITH landed AS (
    SELECT line_id, run_at, key::BIGINT AS steam_appid, value ->> '$' AS html
    FROM checked_lines
    WHERE source = 'pages' AND reason IS NULL
), tokens AS (
    SELECT line_id, run_at, steam_appid, unnest(parts) AS token, generate_subscripts(parts, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
            '<[^>]*>|[^<]+') AS parts
        FROM landed
    )
), from_start AS (
    SELECT * FROM tokens
    QUALIFY position >= min(position) FILTER (
        regexp_matches(token, '^<(?i:div\s[^>]*class)=("([^"]*\s)?p-r-30[\s"]|''([^'']*\s)?p-r-30[\s'']|p-r-30[\s>])')
    ) OVER (PARTITION BY line_id)
), nested AS (
    SELECT *,
        sum(regexp_matches(token, '(?i)^<div\b')::INT - regexp_matches(token, '(?i)^</div\b')::INT) OVER so_far AS depth,
        sum(regexp_matches(token, '(?i)^</?a\b')::INT) OVER so_far AS stretch
    FROM from_start
    WINDOW so_far AS (PARTITION BY line_id ORDER BY position)
), inside AS (
    SELECT * FROM nested QUALIFY min(depth) OVER (PARTITION BY line_id ORDER BY position) > 0
), anchors AS (
    SELECT line_id, steam_appid, run_at, string_agg(token, '' ORDER BY position) FILTER (token NOT LIKE '<%') AS text
    FROM inside
    GROUP BY line_id, run_at, steam_appid, stretch
    HAVING regexp_matches(first(token ORDER BY position), '^<(?i:a\s([^>]*\s)?href)=("[^"]*|''[^'']*|[^\s"'']*)/tag/')
), decoded AS (
    SELECT * REPLACE (replace(replace(replace(text, '&quot;', '"'), '&#x27;', ''''), '&amp;', '&') AS text)
    FROM anchors
)
SELECT DISTINCT line_id, steam_appid, run_at, translate(lower(text), ' -', '__') AS tag FROM decoded WHERE text <> ''
