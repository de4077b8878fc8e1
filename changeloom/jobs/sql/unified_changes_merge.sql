-- uses: all_events
SELECT meta_id, meta_dt, meta_domain, id, type, namespace, title, comment,
       "timestamp", "user", bot, server_name, wiki, route AS origin
FROM all_events
WHERE route IN ('stream', 'batch') AND meta_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY meta_id
    ORDER BY route DESC, meta_dt, meta_domain, id, type, namespace, title, comment,
             "timestamp", "user", bot, server_name, wiki
) = 1
