WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS total FROM app_tags
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS apps, count(*) / (a.total + b.total - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT steam_appid) FROM app_tags) / (a.total * b.total) AS lift
FROM counted a
JOIN counted b ON a.steam_appid = b.steam_appid AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.total, b.total
