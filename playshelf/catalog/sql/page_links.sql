-- Pages are cut into tags and text, and the navigation ends where its count of open navs returns to 0.
-- Only the three commonest entities are decoded here.
WITH tokens AS (
    SELECT page_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
            '<[^>]*>|[^<]+') AS parts
        FROM pages
    )
), from_start AS (
    SELECT * FROM tokens
    QUALIFY position >= min(position) FILTER (
        regexp_matches(token, '(?i)^<nav\b')
    ) OVER (PARTITION BY page_id)
), nested AS (
    SELECT *,
        sum(regexp_matches(token, '(?i)^<nav\b')::INT - regexp_matches(token, '(?i)^</nav\b')::INT) OVER so_far AS depth,
        sum(regexp_matches(token, '(?i)^</?a\b')::INT) OVER so_far AS stretch
    FROM from_start
    WINDOW so_far AS (PARTITION BY page_id ORDER BY position)
), inside AS (
    SELECT * FROM nested QUALIFY min(depth) OVER (PARTITION BY page_id ORDER BY position) > 0
), anchors AS (
    SELECT page_id, string_agg(token, '' ORDER BY position) FILTER (token NOT LIKE '<%') AS text
    FROM inside
    GROUP BY page_id, stretch
    HAVING regexp_matches(first(token ORDER BY position), '(?i)^<a\s([^>]*\s)?href\b')
), decoded AS (
    SELECT page_id, replace(replace(replace(text, '&quot;', '"'), '&#x27;', ''''), '&amp;', '&') AS text FROM anchors
)
SELECT page_id, translate(lower(text), ' -', '__') AS tag, count(*) AS links FROM decoded WHERE text <> '' GROUP BY ALL
