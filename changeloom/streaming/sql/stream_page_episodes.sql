-- uses: topic_events
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY domain, title ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM topic_events
    WHERE type = 'edit' AND has_page AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY domain, title ORDER BY event_time) AS episode
    FROM marked
)
SELECT domain, title, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS edit_count, count(DISTINCT "user") AS editors
FROM numbered
GROUP BY domain, title, episode
