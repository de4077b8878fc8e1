-- uses: raw_events
SELECT meta_id, event_time, event_hour FROM raw_events
