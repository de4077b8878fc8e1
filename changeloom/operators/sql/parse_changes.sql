-- uses: topic_events
SELECT partition_id, record_offset,
       meta_id, meta_dt, meta_domain, id, type, namespace, title, comment,
       "timestamp", "user", bot, server_name, wiki
FROM topic_events
