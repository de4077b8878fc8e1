-- uses: all_events, payload_members
WITH sizes AS (
    SELECT route, holder, position,
           bool_or(key = 'minor' AND kind = 'BOOLEAN' AND (value ->> '$') = 'true') AS minor,
           max(TRY_CAST(value ->> 'new' AS BIGINT)::HUGEINT - TRY_CAST(value ->> 'old' AS BIGINT)) FILTER (
               key = 'length' AND json_type(value, 'old') LIKE '%INT' AND json_type(value, 'new') LIKE '%INT'
           ) AS growth
    FROM payload_members
    GROUP BY ALL
)
SELECT event_day, domain, count(*) AS edit_count, count(*) FILTER (minor) AS minor_edits,
       count(growth) AS sized_edits, TRY_CAST(sum(growth) AS BIGINT) AS net_bytes
FROM all_events
LEFT JOIN sizes USING (route, holder, position)
WHERE route IN ('stream', 'topic') AND type = 'edit'
GROUP BY ALL
