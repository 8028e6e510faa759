-- The entries of each user's newest line with a played game.
SELECT * FROM inventory_entries QUALIFY line_id = max(line_id) FILTER (minutes > 0) OVER (PARTITION BY user_id)
