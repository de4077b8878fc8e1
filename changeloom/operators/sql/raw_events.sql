-- uses: all_events
-- The rows of the raw table.
SELECT * FROM all_events WHERE route = 'stream'
