-- uses: all_events
SELECT file_id, path,
       CASE WHEN landed_at < TIMESTAMPTZ '2025-03-23 00:00:00+00' THEN 1 ELSE 2 END AS run_no,
       count(route) AS rows_loaded,
       count(route) FILTER (coalesce(meta_id, meta_dt, meta_domain, type, title, comment, "user", server_name, wiki) IS NULL
                AND coalesce(id, namespace, "timestamp") IS NULL AND bot IS NULL) AS null_rows,
       count(route) FILTER (type = 'edit') AS edit_rows
FROM archive_files
LEFT JOIN all_events ON route = 'archive' AND holder = file_id
GROUP BY ALL
