SELECT user_id, appid, minutes AS playtime, line_id, run_at FROM chosen_entries WHERE minutes > 0
