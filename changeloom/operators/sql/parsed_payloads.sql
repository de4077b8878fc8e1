-- uses: all_payloads, payload_members
-- Exactly one flat event per payload.
SELECT route, holder, position, all_payloads.record_time, payload,
       max(value ->> 'id') FILTER (key = 'meta' AND kind = 'OBJECT') AS meta_id,
       max(value ->> 'dt') FILTER (key = 'meta' AND kind = 'OBJECT') AS meta_dt,
       max(value ->> 'domain') FILTER (key = 'meta' AND kind = 'OBJECT') AS meta_domain,
       max(TRY_CAST(value ->> '$' AS BIGINT)) FILTER (key = 'id' AND kind LIKE '%INT') AS id,
       max(value ->> '$') FILTER (key = 'type') AS type,
       max(TRY_CAST(value ->> '$' AS INTEGER)) FILTER (key = 'namespace' AND kind LIKE '%INT') AS namespace,
       max(value ->> '$') FILTER (key = 'title') AS title,
       max(value ->> '$') FILTER (key = 'comment') AS comment,
       max(TRY_CAST(value ->> '$' AS BIGINT)) FILTER (key = 'timestamp' AND kind LIKE '%INT') AS "timestamp",
       max(value ->> '$') FILTER (key = 'user') AS "user",
       max(TRY_CAST(value ->> '$' AS BOOLEAN)) FILTER (key = 'bot' AND kind = 'BOOLEAN') AS bot,
       max(value ->> '$') FILTER (key = 'server_name') AS server_name,
       max(value ->> '$') FILTER (key = 'wiki') AS wiki
FROM all_payloads
LEFT JOIN payload_members USING (route, holder, position)
GROUP BY ALL
