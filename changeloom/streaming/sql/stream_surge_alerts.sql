-- uses: topic_events, located_hourly_counts
WITH usual AS (
    SELECT domain, hour(event_hour) AS hour_of_day, sum(edit_count) AS edits,
           (SELECT count(DISTINCT CAST(event_hour AS DATE)) FROM located_hourly_counts) AS days
    FROM located_hourly_counts
    GROUP BY 1, 2
),
live AS (
    SELECT domain, event_hour, hour(event_hour) AS hour_of_day, count(*) AS edit_count
    FROM topic_events
    WHERE type = 'edit' AND event_time IS NOT NULL AND domain IS NOT NULL
    GROUP BY ALL
)
SELECT domain, event_hour, edit_count, coalesce(edits / days, 0) AS usual_count
FROM live
LEFT JOIN usual USING (domain, hour_of_day)
WHERE edit_count >= 5 AND (edits IS NULL OR edit_count * days > 3 * edits)
