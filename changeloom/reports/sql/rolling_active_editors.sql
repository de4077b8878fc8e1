-- uses: raw_events
WITH days AS (
    SELECT DISTINCT domain, "user", event_day, min(event_day) OVER (PARTITION BY domain, "user") AS first_day
    FROM raw_events
    WHERE is_human_edit AND event_time IS NOT NULL AND domain IS NOT NULL
)
SELECT domain, event_day, count(*) AS daily_editors,
       (SELECT count(DISTINCT "user") FROM days AS recent
        WHERE recent.domain = today.domain AND today.event_day - recent.event_day BETWEEN 0 AND 6) AS weekly_editors,
       count(*) FILTER (first_day = event_day) AS new_editors
FROM days AS today
GROUP BY domain, event_day
