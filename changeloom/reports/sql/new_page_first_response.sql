-- uses: raw_events, human_page_edits
WITH creations AS (
    SELECT domain, title, event_time AS created_at, "user" AS creator
    FROM raw_events
    WHERE type = 'new' AND has_page AND event_time IS NOT NULL AND "user" IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain, title ORDER BY event_time, "user") = 1
)
SELECT creations.*, edit."user" AS responder, edit.event_time AS responded_at,
       (epoch_us(edit.event_time) - epoch_us(created_at)) // 1000000 AS wait_seconds
FROM creations
LEFT JOIN human_page_edits AS edit
       ON edit.domain = creations.domain AND edit.title = creations.title
      AND edit.event_time > created_at AND edit."user" <> creator
QUALIFY row_number() OVER (
    PARTITION BY creations.domain, creations.title ORDER BY edit.event_time, edit."user"
) = 1
