-- uses: raw_events
SELECT CAST(grouping(domain, type, namespace, bot) AS INTEGER) AS rolled_up, domain, type, namespace, bot,
       count(*) AS event_count, count(DISTINCT "user") AS users
FROM raw_events
GROUP BY CUBE (domain, type, namespace, bot)
HAVING count(*) > 0
