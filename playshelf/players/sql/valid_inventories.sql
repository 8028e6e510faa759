-- The good inventory lines, with their games as a list of JSON values; null for a private profile.
SELECT line_id, run_at, key AS user_id, CASE WHEN json_type(value) = 'ARRAY' THEN value -> '$[*]' END AS games
FROM checked_lines
WHERE source = 'inventories' AND reason IS NULL
