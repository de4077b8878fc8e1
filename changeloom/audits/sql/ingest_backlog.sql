-- uses: topic_events, raw_events
WITH judged AS (
    SELECT *, CASE WHEN meta_id IS NULL THEN 'unidentified'
                   WHEN meta_id IN (SELECT meta_id FROM raw_events) THEN 'stored'
                   ELSE 'pending' END AS state
    FROM topic_events
)
SELECT partition_id,
       count(*) FILTER (state = 'stored') AS stored_records,
       count(*) FILTER (state = 'pending') AS pending_records,
       count(*) FILTER (state = 'unidentified') AS unidentified,
       max(record_offset) FILTER (state = 'stored') AS last_stored_offset,
       min(record_offset) FILTER (state = 'pending') AS first_pending_offset,
       min(record_time) FILTER (state = 'pending') AS pending_since
FROM judged
GROUP BY ALL
