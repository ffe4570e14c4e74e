SELECT DISTINCT url, referrer, user_id, device_id, host, event_time FROM web_events
