-- The payloads of each archived file, in order.
SELECT file_id, unnest(parts) AS payload, generate_subscripts(parts, 1) AS line_no
FROM (
    SELECT file_id,
           CASE WHEN ends_with(path, '.json') THEN [content]
                ELSE regexp_split_to_array(regexp_replace(content, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r')
           END AS parts
    FROM archive_files
    WHERE content <> ''
)
