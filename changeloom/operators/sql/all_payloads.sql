-- uses: filter_messages, file_payloads
-- Every payload as text. `holder` and `position` say where it lies: partition and offset, capture
-- and frame, or file and line. DuckDB decodes a bad byte as '?', so real question marks are
-- parked on U+FFFF meanwhile.
SELECT 'topic' AS route, partition_id AS holder, record_offset AS position,
       record_time AT TIME ZONE 'UTC' AS record_time,
       coalesce(
           try(decode(value)),
           translate(
               decode(unhex(replace(replace(
                   regexp_replace(hex(value), '(..)', '\1 ', 'g'), '3F ', 'EFBFBF'), ' ', '')), 'replace'),
               '?' || chr(65535), chr(65533) || '?')
       ) AS payload
FROM topic_records
UNION ALL
SELECT 'feed', capture_id, frame_no, NULL, data FROM filter_messages
UNION ALL
SELECT 'archive', file_id, line_no, NULL, payload FROM file_payloads
