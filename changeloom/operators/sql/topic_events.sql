-- uses: all_events
-- One event per topic record.
SELECT holder AS partition_id, position AS record_offset, * FROM all_events WHERE route = 'topic'
