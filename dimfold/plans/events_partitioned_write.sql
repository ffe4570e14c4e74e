SELECT url, referrer, user_id, device_id, host, event_time, CAST(event_time AS DATE) AS event_date FROM web_events
