-- uses: raw_events
WITH edits AS (
    SELECT domain, isodow(event_day) AS weekday, hour(event_time) AS hour_of_day, event_time
    FROM raw_events
    WHERE is_human_edit AND event_time IS NOT NULL AND domain IS NOT NULL
),
grid AS (
    SELECT domain, weekday, CAST(unnest(range(24)) AS INTEGER) AS hour_of_day
    FROM (SELECT domain, CAST(unnest(range(1, 8)) AS INTEGER) AS weekday FROM (SELECT DISTINCT domain FROM edits))
)
SELECT domain, weekday, hour_of_day, count(event_time) AS edit_count,
       edit_count / sum(edit_count) OVER (PARTITION BY domain) AS share
FROM grid
LEFT JOIN edits USING (domain, weekday, hour_of_day)
GROUP BY domain, weekday, hour_of_day
