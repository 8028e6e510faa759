WITH keyed AS (
    SELECT source, run_at,
        CASE WHEN reason IS NOT NULL THEN NULL WHEN source = 'inventories' THEN key ELSE key::BIGINT::VARCHAR END AS id
    FROM checked_lines
), dated AS (
    SELECT *, min(run_at) OVER (PARTITION BY source, id) AS first_run FROM keyed
)
SELECT source, run_at, count(*) AS lines, count(*) - count(id) AS rejected, count(DISTINCT id) AS ids,
    count(DISTINCT id) FILTER (run_at = first_run) AS new_ids
FROM dated
GROUP BY source, run_at
