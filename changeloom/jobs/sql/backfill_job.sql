-- uses: all_events
SELECT meta_id, meta_dt, meta_domain, id, type, namespace, title, comment,
       "timestamp", "user", bot, server_name, wiki
FROM all_events
WHERE route IN ('batch', 'archive')
