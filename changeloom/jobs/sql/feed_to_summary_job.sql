-- uses: all_events
SELECT event_hour, domain, count(*) AS edit_count
FROM all_events
WHERE route = 'feed' AND type = 'edit'
GROUP BY ALL
