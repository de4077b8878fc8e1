-- uses: raw_events
SELECT meta_id, meta_dt, event_time FROM raw_events
