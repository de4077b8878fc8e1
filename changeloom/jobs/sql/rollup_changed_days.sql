-- uses: all_events
SELECT event_hour, domain, count(*) AS edit_count
FROM all_events
WHERE type = 'edit' AND route IN ('stream', 'topic')
GROUP BY ALL
