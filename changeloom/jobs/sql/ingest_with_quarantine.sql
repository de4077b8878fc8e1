-- uses: topic_events
SELECT partition_id, record_offset,
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
            WHEN coalesce(meta_id, meta_dt, meta_domain, type, title, comment, "user", server_name, wiki) IS NULL
                AND coalesce(id, namespace, "timestamp") IS NULL AND bot IS NULL THEN 'no_fields'
            WHEN type IS NULL THEN 'no_type'
            WHEN event_time IS NULL THEN 'no_event_time'
            WHEN domain IS NULL OR domain = '' THEN 'no_domain'
            ELSE 'accepted'
       END AS verdict,
       meta_id,
       CASE WHEN verdict <> 'accepted' THEN octet_length(value) END AS kept_bytes
FROM topic_events
JOIN topic_records USING (partition_id, record_offset)
