-- uses: topic_events
SELECT event_hour, domain, count(*) AS edit_count FROM topic_events WHERE type = 'edit' GROUP BY ALL
