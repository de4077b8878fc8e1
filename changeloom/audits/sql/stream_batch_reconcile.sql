-- uses: all_events
WITH copies AS (
    SELECT meta_id, meta_dt, meta_domain, id, type, namespace, title, comment,
           "timestamp", "user", bot, server_name, wiki, route, event_day
    FROM all_events
    WHERE route IN ('stream', 'batch') AND meta_id IS NOT NULL
),
agreed AS (
    SELECT * EXCLUDE (route) FROM copies WHERE route = 'stream'
    INTERSECT
    SELECT * EXCLUDE (route) FROM copies WHERE route = 'batch'
),
ids AS (
    SELECT meta_id, min(event_day) AS event_day,
           bool_or(route = 'stream') AS streamed, bool_or(route = 'batch') AS loaded,
           meta_id IN (SELECT meta_id FROM agreed) AS agrees
    FROM copies
    GROUP BY meta_id
)
SELECT event_day, count(*) FILTER (streamed AND loaded) AS in_both,
       count(*) FILTER (NOT loaded) AS stream_only, count(*) FILTER (NOT streamed) AS batch_only,
       count(*) FILTER (streamed AND loaded AND NOT agrees) AS differing
FROM ids
GROUP BY event_day
