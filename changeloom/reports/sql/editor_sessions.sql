-- uses: raw_events
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS after_pause
    FROM raw_events
    WHERE type = 'edit' AND "user" IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY "user" ORDER BY event_time) AS session_no
    FROM marked
)
SELECT "user" AS user_name, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS edit_count, count(DISTINCT (domain, title)) FILTER (has_page) AS pages,
       count(DISTINCT domain) AS domains
FROM numbered
GROUP BY "user", session_no
