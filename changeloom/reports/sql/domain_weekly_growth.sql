-- uses: located_hourly_counts
WITH weekly AS (
    SELECT domain, CAST(date_trunc('week', CAST(event_hour AS DATE)) AS DATE) AS week_start,
           CAST(sum(edit_count) AS BIGINT) AS n
    FROM located_hourly_counts
    GROUP BY ALL
)
SELECT domain, week_start, coalesce(n, 0) AS edit_count, coalesce(earlier, 0) AS previous_count,
       (edit_count - earlier) / earlier AS growth,
       edit_count / sum(n) OVER (PARTITION BY week_start) AS share
FROM weekly
FULL JOIN (SELECT domain, week_start + 7 AS week_start, n AS earlier FROM weekly) USING (domain, week_start)
WHERE week_start IN (SELECT week_start FROM weekly)
