-- uses: raw_events
SELECT meta_id, meta_dt, meta_domain, id, type, namespace, title, comment,
       "timestamp", "user", bot, server_name, wiki, event_hour
FROM raw_events
