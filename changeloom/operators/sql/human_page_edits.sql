-- uses: raw_events
-- The timed edits that people made to pages.
SELECT * FROM raw_events WHERE is_human_edit AND has_page AND event_time IS NOT NULL
