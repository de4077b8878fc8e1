-- uses: raw_events
WITH counts AS (
    SELECT event_hour AS hour, count(*) AS n FROM raw_events WHERE event_time IS NOT NULL GROUP BY ALL
),
ordinary AS (
    SELECT own.hour
    FROM counts AS own
    JOIN counts AS other
      ON hour(other.hour) = hour(own.hour) AND abs(date_diff('day', other.hour, own.hour)) BETWEEN 1 AND 7
    GROUP BY own.hour, own.n
    HAVING 3 * own.n >= list(other.n ORDER BY other.n DESC)[2] AND list(other.n ORDER BY other.n DESC)[2] >= 5
),
covered AS (
    SELECT hour, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT hour + to_days(unnest(range(-7, 8))::INTEGER) AS hour FROM counts) AS grid
    LEFT JOIN counts USING (hour)
    WHERE EXISTS (FROM ordinary WHERE date_diff('hour', ordinary.hour, grid.hour) BETWEEN 0 AND 168)
      AND EXISTS (FROM ordinary WHERE date_diff('hour', grid.hour, ordinary.hour) BETWEEN 0 AND 168)
)
SELECT own.hour AS event_hour, own.n AS event_count,
       least(avg(other.n) FILTER (other.hour < own.hour),
             avg(other.n) FILTER (other.hour > own.hour)) AS expected_count
FROM covered AS own
JOIN covered AS other
  ON hour(other.hour) = hour(own.hour) AND abs(date_diff('day', other.hour, own.hour)) <= 7
GROUP BY own.hour, own.n
HAVING expected_count >= 5 AND 3 * event_count < expected_count
