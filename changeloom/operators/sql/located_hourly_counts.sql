-- uses: raw_events
-- Edits per hour and domain, where both are known.
SELECT domain, event_hour, count(*) AS edit_count
FROM raw_events
WHERE type = 'edit' AND event_time IS NOT NULL AND domain IS NOT NULL
GROUP BY ALL
