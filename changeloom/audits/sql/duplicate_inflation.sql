-- uses: raw_events
SELECT event_hour, domain, count(*) AS edit_count,
       count(DISTINCT meta_id) + count(*) FILTER (meta_id IS NULL) AS unique_edits,
       edit_count - unique_edits AS surplus
FROM raw_events
WHERE type = 'edit'
GROUP BY event_hour, domain
