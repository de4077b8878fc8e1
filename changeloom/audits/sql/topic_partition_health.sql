WITH stepped AS (
    SELECT *, record_time < lag(record_time) OVER (PARTITION BY partition_id ORDER BY record_offset) AS backward
    FROM topic_records
)
SELECT partition_id, count(*) AS records, count(*) / sum(count(*)) OVER () AS record_share,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       last_offset - first_offset + 1 - records AS missing_offsets,
       count(*) - count(value) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (backward) AS backward_steps
FROM stepped
GROUP BY partition_id
