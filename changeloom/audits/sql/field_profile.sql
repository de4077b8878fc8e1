-- uses: table_scan
WITH fields AS (
    SELECT unnest(['meta_id', 'meta_dt', 'meta_domain', 'id', 'type', 'namespace', 'title', 'comment',
                   'timestamp', 'user', 'bot', 'server_name', 'wiki']) AS field
),
counted AS (
    SELECT field, value, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM table_scan) ON COLUMNS(*) INTO NAME field VALUE value)
    GROUP BY ALL
)
SELECT field, (SELECT count(*) FROM table_scan) AS row_count,
       CAST((SELECT count(*) FROM table_scan) - coalesce(sum(n), 0) AS BIGINT) AS null_count,
       count(n) AS distinct_count, coalesce(max(n), 0) AS top_count,
       CASE WHEN field NOT IN ('id', 'namespace', 'timestamp', 'bot')
            THEN CAST(max(length(value)) AS INTEGER) END AS max_length
FROM fields
LEFT JOIN counted USING (field)
GROUP BY field
