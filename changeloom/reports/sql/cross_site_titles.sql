-- uses: human_page_edits
WITH edits AS (
    SELECT *, row_number() OVER (PARTITION BY event_day, title, domain ORDER BY event_time) = 1 AS arrives
    FROM human_page_edits
    WHERE namespace = 0
)
SELECT event_day, title, count(DISTINCT domain) AS domains, count(DISTINCT "user") AS editors,
       count(*) AS edit_count, min(event_time) AS first_time,
       first(domain ORDER BY event_time, domain) AS first_domain,
       (list(event_time ORDER BY event_time) FILTER (arrives))[3] AS spread_time
FROM edits
GROUP BY event_day, title
HAVING domains >= 3
