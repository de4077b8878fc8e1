-- uses: topic_events
SELECT domain,
       CAST(row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, "user") AS INTEGER) AS place,
       "user" AS user_name, count(*) AS edit_count
FROM topic_events
WHERE is_human_edit AND domain IS NOT NULL
GROUP BY domain, "user"
QUALIFY place <= 10
