-- uses: raw_events
SELECT event_day, domain,
       CAST(row_number() OVER (
           PARTITION BY event_day, domain ORDER BY count(*) DESC, count(DISTINCT "user") DESC, title
       ) AS INTEGER) AS place,
       title, count(*) AS edit_count, count(DISTINCT "user") AS editors
FROM raw_events
WHERE type = 'edit' AND namespace = 0 AND has_page AND event_time IS NOT NULL
GROUP BY event_day, domain, title
QUALIFY place <= 10
