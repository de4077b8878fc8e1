-- The frames with data in each capture, found line by line.
WITH lines AS (
    SELECT capture_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT capture_id, regexp_split_to_array(body, '\r\n|\n|\r') AS parts FROM feed_captures)
),
fields AS (
    SELECT capture_id, line_no,
           count(*) FILTER (line = '') OVER (PARTITION BY capture_id ORDER BY line_no) AS block,
           split_part(line, ':', 1) AS name,
           regexp_replace(line, '^[^:]*(: ?)?', '') AS text
    FROM lines
)
SELECT capture_id,
       CAST(row_number() OVER (PARTITION BY capture_id ORDER BY block) AS INTEGER) AS frame_no,
       coalesce(nullif(arg_max(text, line_no) FILTER (name = 'event'), ''), 'message') AS event,
       string_agg(text, chr(10) ORDER BY line_no) FILTER (name = 'data') AS data
FROM fields
GROUP BY capture_id, block
HAVING bool_or(name = 'data')
