-- uses: parsed_payloads
-- The events of every route, flat, with their UTC event time.
WITH pooled AS (
    SELECT 'stream' AS route, meta.id AS meta_id, meta.dt AS meta_dt, meta.domain AS meta_domain,
           * EXCLUDE (meta)
    FROM stream_changes
    UNION ALL
    SELECT 'batch', meta.id, meta.dt, meta.domain, * EXCLUDE (meta) FROM batch_changes
    UNION ALL BY NAME
    SELECT * FROM parsed_payloads
),
split AS (
    SELECT *, regexp_extract(
        meta_dt,
        '^\s*(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?)?\s*$',
        ['date', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS part
    FROM pooled
)
SELECT * EXCLUDE (part),
       meta_domain AS domain,
       type = 'edit' AND NOT bot AND "user" IS NOT NULL AS is_human_edit,
       meta_domain IS NOT NULL AND title IS NOT NULL AS has_page,
       TRY_CAST(part.date AS TIMESTAMP) + to_microseconds(
           1000000 * (3600 * ('0' || part.h)::BIGINT + 60 * ('0' || part.m)::BIGINT + ('0' || part.s)::BIGINT)
           + rpad(part.fraction, 6, '0')::BIGINT
           - 60000000 * (60 * (part.sign || '0' || part.zone_h)::BIGINT + (part.sign || '0' || part.zone_m)::BIGINT)
       ) AS event_time,
       CAST(event_time AS DATE) AS event_day,
       event_day + to_hours(hour(event_time)) AS event_hour
FROM split
