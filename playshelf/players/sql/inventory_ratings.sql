SELECT user_id, appid, minutes AS playtime FROM chosen_entries WHERE minutes > 0
