-- uses: all_events
SELECT domain, title, min(event_time) OVER page AS first_time, event_time AS last_time,
       count(*) OVER page AS change_count, id AS last_id, "user" AS last_user, comment AS last_comment
FROM all_events
WHERE route IN ('stream', 'topic') AND type IN ('edit', 'new') AND has_page AND event_time IS NOT NULL
WINDOW page AS (PARTITION BY domain, title)
QUALIFY row_number() OVER (
    page ORDER BY event_time DESC, id DESC NULLS LAST, "user" DESC NULLS LAST, comment DESC NULLS LAST
) = 1
