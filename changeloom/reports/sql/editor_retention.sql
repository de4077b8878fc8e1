-- uses: raw_events
WITH days AS (
    SELECT DISTINCT "user", event_day, min(event_day) OVER (PARTITION BY "user") AS cohort_day
    FROM raw_events
    WHERE is_human_edit AND event_time IS NOT NULL
)
SELECT cohort_day, CAST(event_day - cohort_day AS INTEGER) AS day_offset, count(*) AS active_editors,
       cohort_size, count(*) / cohort_size AS retention
FROM days
JOIN (SELECT cohort_day, count(DISTINCT "user") AS cohort_size FROM days GROUP BY ALL) USING (cohort_day)
GROUP BY cohort_day, event_day, cohort_size
