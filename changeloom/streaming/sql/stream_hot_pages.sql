-- uses: topic_events
SELECT event_hour + to_minutes(15 * (minute(event_time) // 15 - quarters_back)) AS window_start,
       domain, title, count(*) AS edit_count, count(*) FILTER (bot) AS bot_edits,
       max(event_time) AS last_time
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM topic_events)
WHERE type = 'edit' AND has_page AND event_time IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
