-- uses: raw_events
SELECT event_day, domain,
       count(*) FILTER (bot) AS bot_edits,
       count(*) FILTER (bot IS NULL OR (NOT bot AND "user" IS NULL)) AS unknown_edits,
       count(*) FILTER (
           NOT bot AND regexp_full_match("user", '(\d{1,3}\.){3}\d{1,3}|([[:xdigit:]]{1,4}:){7}[[:xdigit:]]{1,4}')
       ) AS address_edits,
       count(*) - bot_edits - unknown_edits - address_edits AS account_edits,
       bot_edits / count(*) AS bot_share
FROM raw_events
WHERE type = 'edit'
GROUP BY event_day, domain
