-- uses: raw_events
WITH edits AS (
    SELECT *, CASE WHEN "timestamp" BETWEEN 1000000000 AND 9999999999 THEN epoch_ms("timestamp" * 1000)
                   WHEN "timestamp" BETWEEN 1000000000000 AND 9999999999999 THEN epoch_ms("timestamp")
              END AS clock
    FROM raw_events
    WHERE type = 'edit'
)
SELECT coalesce(event_hour, date_trunc('hour', clock)) AS event_hour,
       coalesce(domain, server_name) AS domain,
       count(*) AS edit_count,
       count(*) FILTER (edits.event_hour IS NULL AND clock IS NOT NULL
                        OR edits.domain IS NULL AND server_name IS NOT NULL) AS repaired_edits
FROM edits
GROUP BY 1, 2
