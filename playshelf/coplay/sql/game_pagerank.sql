WITH RECURSIVE links AS (
    SELECT appid, neighbour, cosine / sum(cosine) OVER (PARTITION BY appid) AS share FROM coplay_neighbours
    UNION ALL SELECT DISTINCT appid, appid, 0 FROM coplay_neighbours
), walk AS (
    SELECT 0 AS step, appid, 1 / count(*) OVER () AS pagerank, 0::BIGINT AS in_links, count(*) OVER () AS n
    FROM (SELECT DISTINCT appid FROM coplay_neighbours)
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / n + 0.85 * sum(pagerank * share), count(*) - 1, n
    FROM walk
    JOIN links USING (appid)
    WHERE step < 20
    GROUP BY step, neighbour, n
)
SELECT appid, pagerank, in_links FROM walk WHERE step = 20
