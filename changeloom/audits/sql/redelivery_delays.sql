-- uses: topic_events
WITH copies AS (
    SELECT epoch_us(record_time) - epoch_us(first(record_time) OVER same_event) AS delay
    FROM topic_events
    WHERE meta_id IS NOT NULL
    WINDOW same_event AS (PARTITION BY meta_id ORDER BY record_time)
    QUALIFY row_number() OVER same_event > 1
)
SELECT memory_seconds,
       (SELECT count(*) FROM copies) AS redeliveries,
       (SELECT count(*) FROM copies WHERE delay > memory_seconds::BIGINT * 1000000) AS missed
FROM (SELECT unnest([0, 60, 600, 3600, 86400]) AS memory_seconds)
