-- uses: raw_events
SELECT event_hour, domain, count(*) AS event_count FROM raw_events GROUP BY ALL
