WITH counted AS (
    SELECT app_id, owners AS estimated_owners, count(DISTINCT user_id) AS crawled_owners
    FROM directory_entries
    LEFT JOIN inventory_entries ON appid = app_id
    WHERE owners > 0
    GROUP BY ALL
), expected AS (
    SELECT *, estimated_owners * sum(crawled_owners) OVER () / sum(estimated_owners) OVER () AS expected_owners
    FROM counted
)
SELECT *, crawled_owners / nullif(expected_owners, 0) AS ratio FROM expected
