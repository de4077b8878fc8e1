-- uses: located_hourly_counts
WITH ranked AS (
    SELECT event_hour,
           CAST(row_number() OVER (PARTITION BY event_hour ORDER BY edit_count DESC, domain) AS INTEGER) AS place,
           domain, edit_count, edit_count / sum(edit_count) OVER (PARTITION BY event_hour) AS share
    FROM located_hourly_counts
)
SELECT now.*, earlier.place AS previous_place
FROM ranked AS now
LEFT JOIN ranked AS earlier
       ON earlier.domain = now.domain AND earlier.event_hour = now.event_hour - INTERVAL 1 HOUR
WHERE now.place <= 5
