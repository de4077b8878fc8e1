-- uses: all_events
WITH marked AS (
    SELECT *, coalesce(event_time < TIMESTAMP '2025-03-17', false) AS expired FROM all_events
),
remaining AS (
    SELECT meta_id FROM marked WHERE route = 'stream' AND NOT expired AND meta_id IS NOT NULL
)
SELECT event_hour, domain, count(*) FILTER (type = 'edit') AS edit_count,
       count(*) FILTER (NOT expired) AS raw_rows
FROM marked
WHERE route = 'stream' AND (NOT expired OR type = 'edit')
   OR route = 'batch' AND NOT expired AND meta_id IS NOT NULL AND meta_id NOT IN (FROM remaining)
GROUP BY ALL
