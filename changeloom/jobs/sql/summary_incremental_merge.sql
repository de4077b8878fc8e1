-- uses: all_events
SELECT event_hour, domain, count(*) AS edit_count,
       max(CASE WHEN route = 'stream' THEN 0
                WHEN record_time < TIMESTAMP '2025-03-27' THEN 1
                ELSE 2 END) AS last_batch
FROM all_events
WHERE route IN ('stream', 'topic') AND type = 'edit'
GROUP BY ALL
