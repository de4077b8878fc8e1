-- uses: topic_events
WITH edits AS (
    SELECT record_time, event_hour, {'hour': event_hour, 'domain': domain} AS summary_row
    FROM topic_events
    WHERE type = 'edit' AND event_time IS NOT NULL
),
judged AS (
    SELECT *, record_time > event_hour + to_seconds(3600 + wait_seconds) AS missing
    FROM (SELECT unnest([0, 60, 600, 3600, 86400]) AS wait_seconds)
    LEFT JOIN edits ON true
)
SELECT wait_seconds, count(summary_row) AS edit_count, count(*) FILTER (missing) AS missing_edits,
       count(DISTINCT summary_row) AS summary_rows,
       count(DISTINCT summary_row) FILTER (missing) AS unsettled_rows
FROM judged
GROUP BY ALL
