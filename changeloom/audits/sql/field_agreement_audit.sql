-- uses: raw_events
WITH counted AS (
    SELECT *, count(wiki) OVER (PARTITION BY domain, wiki) AS wiki_rows FROM raw_events
),
judged AS (
    SELECT *, first_value(wiki) OVER (PARTITION BY domain ORDER BY wiki_rows DESC, wiki) AS usual_wiki
    FROM counted
)
SELECT domain, count(*) AS row_count, count(*) - count(event_time) AS untimed,
       count(*) FILTER (abs("timestamp" - floor(epoch(event_time))) > 60) AS clock_mismatches,
       count(*) FILTER (domain <> server_name) AS host_mismatches,
       usual_wiki, count(*) FILTER (wiki <> usual_wiki) AS wiki_mismatches
FROM judged
GROUP BY domain, usual_wiki
