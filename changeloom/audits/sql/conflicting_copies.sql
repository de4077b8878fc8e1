-- uses: all_events
WITH versions AS (
    SELECT meta_id, meta_dt, meta_domain, id, type, namespace, title, comment,
           "timestamp", "user", bot, server_name, wiki, count(*) AS copies
    FROM all_events
    WHERE route IN ('stream', 'batch') AND meta_id IS NOT NULL
    GROUP BY ALL
)
SELECT meta_id, CAST(sum(copies) AS BIGINT) AS copies, count(*) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [meta_dt]) > 1 THEN 'meta_dt' END,
           CASE WHEN count(DISTINCT [meta_domain]) > 1 THEN 'meta_domain' END,
           CASE WHEN count(DISTINCT [id]) > 1 THEN 'id' END,
           CASE WHEN count(DISTINCT [type]) > 1 THEN 'type' END,
           CASE WHEN count(DISTINCT [namespace]) > 1 THEN 'namespace' END,
           CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
           CASE WHEN count(DISTINCT [comment]) > 1 THEN 'comment' END,
           CASE WHEN count(DISTINCT ["timestamp"]) > 1 THEN 'timestamp' END,
           CASE WHEN count(DISTINCT ["user"]) > 1 THEN 'user' END,
           CASE WHEN count(DISTINCT [bot]) > 1 THEN 'bot' END,
           CASE WHEN count(DISTINCT [server_name]) > 1 THEN 'server_name' END,
           CASE WHEN count(DISTINCT [wiki]) > 1 THEN 'wiki' END
       ) AS differing_fields
FROM versions
GROUP BY meta_id
HAVING count(*) > 1
