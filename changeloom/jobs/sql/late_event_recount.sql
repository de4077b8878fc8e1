-- uses: all_events
SELECT event_hour, domain, count(*) FILTER (route = 'stream') AS count_before, count(*) AS edit_count
FROM all_events
WHERE route IN ('stream', 'topic') AND type = 'edit'
GROUP BY ALL
