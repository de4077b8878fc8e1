-- uses: raw_events
WITH neighbours AS (
    SELECT wiki, id, lag(id) OVER (PARTITION BY wiki ORDER BY id) AS previous, min(event_time) AS resumed_at
    FROM raw_events
    WHERE wiki IS NOT NULL AND id IS NOT NULL
    GROUP BY wiki, id
)
SELECT wiki, previous + 1 AS first_missing, id - 1 AS last_missing,
       TRY_CAST(id::HUGEINT - previous - 1 AS BIGINT) AS missing_count, resumed_at
FROM neighbours
WHERE previous + 1 < id
