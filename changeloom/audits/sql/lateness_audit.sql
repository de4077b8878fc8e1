-- uses: topic_events
WITH considered AS (
    SELECT type, event_hour, domain,
           epoch_us(max(event_time) OVER (PARTITION BY partition_id ORDER BY record_offset))
               - epoch_us(event_time) AS lateness
    FROM topic_events
    WHERE event_time <= record_time
)
SELECT allowance_seconds, (SELECT count(*) FROM considered) AS records,
       count(lateness) AS late_records, count(*) FILTER (type = 'edit') AS late_edits,
       count(DISTINCT (event_hour, domain)) FILTER (type = 'edit') AS summary_rows_hit
FROM (VALUES (0), (60), (600), (3600), (86400)) AS allowances (allowance_seconds)
LEFT JOIN considered ON lateness > allowance_seconds::BIGINT * 1000000
GROUP BY allowance_seconds
