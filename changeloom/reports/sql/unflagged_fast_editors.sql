-- uses: raw_events
WITH rates AS (
    SELECT "user", event_time,
           count(*) OVER (PARTITION BY "user" ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING) AS rate
    FROM (SELECT DISTINCT "user", event_time, meta_id FROM raw_events WHERE is_human_edit AND event_time IS NOT NULL)
)
SELECT "user" AS user_name, max(rate) AS peak_rate, first(event_time ORDER BY rate DESC, event_time) AS peak_time,
       count(*) FILTER (rate >= 8) AS fast_edits, count(*) AS edit_count
FROM rates
GROUP BY "user"
HAVING max(rate) >= 8
