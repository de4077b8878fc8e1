-- uses: raw_events
SELECT meta_id, meta_dt, meta_domain, id, type, namespace, title,
       CASE WHEN meta_id IS NULL OR comment = '(hidden)'
              OR bool_and(coalesce(comment <> '(hidden)', false)) OVER copies THEN comment END AS comment,
       "timestamp",
       CASE WHEN meta_id IS NULL OR "user" = '(hidden)'
              OR bool_and(coalesce("user" <> '(hidden)', false)) OVER copies THEN "user" END AS "user",
       bot, server_name, wiki
FROM raw_events
WINDOW copies AS (PARTITION BY meta_id)
