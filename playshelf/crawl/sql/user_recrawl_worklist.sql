SELECT user_id, CASE WHEN max(run_at) IS NULL THEN 'never' ELSE 'stale' END AS reason, max(run_at) AS last_run_at
FROM user_id_list
LEFT JOIN valid_inventories USING (user_id)
GROUP BY user_id
HAVING max(run_at) IS NULL OR max(run_at) < (SELECT max(run_at) - INTERVAL 672 HOUR FROM inventory_lines)
