SELECT * FROM web_events WHERE user_id IS NULL OR user_id % 10 <> 0
