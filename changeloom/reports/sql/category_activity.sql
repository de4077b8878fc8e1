-- uses: raw_events
WITH announced AS (
    SELECT domain, title AS category, event_time AS filed_at, strpos(comment, ']]') AS title_end,
           substr(comment, 4, title_end - 4) AS member,
           starts_with(substr(comment, title_end), ']] filed here') AS filed,
           starts_with(substr(comment, title_end), ']] taken out') AS taken_out
    FROM raw_events
    WHERE type = 'categorize' AND has_page AND starts_with(comment, '[[:') AND contains(comment, ']]')
),
edits AS (
    SELECT row_number() OVER () AS edit_no, domain, title, event_time, event_day, "user"
    FROM raw_events WHERE type = 'edit'
),
latest AS (
    SELECT edits.*, category, filed
    FROM edits
    JOIN announced ON announced.domain = edits.domain AND member = title AND filed_at <= event_time
    WHERE filed OR taken_out
    QUALIFY row_number() OVER (PARTITION BY edit_no, category ORDER BY filed_at DESC, filed) = 1
)
SELECT event_day, domain, category, count(*) AS edit_count,
       count(DISTINCT title) AS pages, count(DISTINCT "user") AS editors
FROM latest WHERE filed
GROUP BY ALL
