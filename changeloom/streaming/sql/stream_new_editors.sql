-- uses: topic_events, raw_events
SELECT domain, "user" AS user_name, event_time AS first_time, title AS first_title
FROM topic_events
ANTI JOIN raw_events USING (domain, "user")
WHERE is_human_edit AND event_time IS NOT NULL AND domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain, "user" ORDER BY event_time, title NULLS LAST) = 1
