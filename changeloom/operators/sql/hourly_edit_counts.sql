-- uses: raw_events
SELECT event_hour, domain, count(*) AS edit_count FROM raw_events WHERE type = 'edit' GROUP BY ALL
