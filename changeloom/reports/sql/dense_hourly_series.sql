-- uses: located_hourly_counts
WITH hours AS (
    SELECT list(DISTINCT day + to_hours(hour_of_day)) AS covered
    FROM (SELECT CAST(event_hour AS DATE) AS day, unnest(range(24)) AS hour_of_day FROM located_hourly_counts)
),
filled AS (
    SELECT domain, event_hour, coalesce(edit_count, 0) AS edit_count
    FROM (SELECT domain, unnest((SELECT covered FROM hours)) AS event_hour
          FROM (SELECT DISTINCT domain FROM located_hourly_counts))
    LEFT JOIN located_hourly_counts USING (domain, event_hour)
)
SELECT *,
       sum(edit_count) OVER (
           PARTITION BY domain ORDER BY event_hour RANGE INTERVAL 23 HOUR PRECEDING) / 24 AS moving_average,
       CAST(sum(edit_count) OVER (PARTITION BY domain ORDER BY event_hour) AS BIGINT) AS running_total
FROM filled
