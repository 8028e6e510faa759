-- Unlike the job, this counts every mention of a name that an object repeats.
WITH RECURSIVE members AS (
    SELECT line_id, run_at, NULL::VARCHAR AS path, value
    FROM checked_lines
    WHERE source = 'details' AND reason IS DISTINCT FROM 'not_single_key' AND json_type(value) = 'OBJECT'
    UNION ALL
    SELECT line_id, run_at, concat_ws('.', path, coalesce(unnest(json_keys(value)), '[]')),
        unnest(if(json_type(value) = 'OBJECT', json_extract(value, '$.*'), json_extract(value, '$[*]')))
    FROM members
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
), typed AS (
    SELECT line_id, run_at, path,
        CASE coalesce(json_type(value), 'NULL')
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'list'
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null'
            ELSE if(try_cast(regexp_extract(value, '^-?\d+$') AS BIGINT) IS NULL, 'number', 'integer')
        END AS json_type
    FROM members
    WHERE path IS NOT NULL
)
SELECT path, json_type, count(DISTINCT line_id) AS lines,
    count(DISTINCT line_id) / (SELECT count(*) FROM members WHERE path IS NULL) AS share,
    min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM typed
GROUP BY path, json_type
