-- uses: payload_members
SELECT key AS key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
            ELSE 'number'
       END AS value_kind,
       count(*) AS records, min(record_time) AS first_seen, max(record_time) AS last_seen,
       key IN ('meta', 'id', 'type', 'namespace', 'title', 'comment', 'timestamp', 'user', 'bot',
               'server_name', 'wiki') AS in_schema
FROM payload_members
WHERE route = 'topic'
GROUP BY ALL
