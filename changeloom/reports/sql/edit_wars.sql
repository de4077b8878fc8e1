-- uses: human_page_edits
WITH triples AS (
    SELECT *, lag("user") OVER page AS rival, lag("user", 2) OVER page AS opener,
           lag(event_time, 2) OVER page AS opened_at
    FROM (SELECT DISTINCT domain, title, "user", event_time FROM human_page_edits)
    WINDOW page AS (PARTITION BY domain, title ORDER BY event_time, "user")
)
SELECT domain, title, least("user", rival) AS user_a, greatest("user", rival) AS user_b,
       count(*) AS comebacks, min(event_time) AS first_time, max(event_time) AS last_time
FROM triples
WHERE "user" = opener AND "user" <> rival AND event_time <= opened_at + INTERVAL 24 HOUR
GROUP BY ALL
HAVING count(*) >= 3
