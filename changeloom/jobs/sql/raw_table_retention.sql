-- uses: raw_events
SELECT meta_id, meta_dt, meta_domain, id, type, namespace, title, comment,
       "timestamp", "user", bot, server_name, wiki,
       CASE WHEN event_time < TIMESTAMP '2025-03-10' THEN 'archive' ELSE 'table' END AS stored_in
FROM raw_events
