-- uses: raw_events
WITH edits AS (
    SELECT domain, title, event_time, "user",
           bool_or(regexp_matches(comment, '(?i)^(undo|undid|revert|reverted|rv)(\PL|$)')) AS says_undo
    FROM raw_events
    WHERE type = 'edit' AND has_page AND "user" IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT "user" AS user_name,
           says_undo AND lag("user") OVER turns <> "user" AS undoes,
           lead(says_undo) OVER turns AND lead("user") OVER turns <> "user" AS undone
    FROM edits
    WINDOW turns AS (PARTITION BY domain, title ORDER BY event_time, "user")
)
SELECT user_name, count(*) AS edit_count, count(*) FILTER (undoes) AS undos_made,
       count(*) FILTER (undone) AS undone_edits, count(*) FILTER (undone) / count(*) AS undone_share
FROM judged
GROUP BY ALL
