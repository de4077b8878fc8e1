-- uses: human_page_edits
WITH crowds AS (
    SELECT domain, title, now.event_time, count(DISTINCT other."user") AS crowd
    FROM human_page_edits AS now
    JOIN human_page_edits AS other USING (domain, title)
    WHERE other.event_time > now.event_time - INTERVAL 60 MINUTE AND other.event_time <= now.event_time
    GROUP BY ALL
)
SELECT domain, title, max(crowd) AS peak_editors,
       first(event_time ORDER BY crowd DESC, event_time) AS peak_time, min(event_time) AS first_alert_time
FROM crowds
WHERE crowd >= 5
GROUP BY domain, title
