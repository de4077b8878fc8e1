-- uses: raw_events
WITH counts AS (
    SELECT domain, "user", count(*) AS x
    FROM raw_events
    WHERE type = 'edit' AND "user" IS NOT NULL AND domain IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT domain, x, row_number() OVER (wiki ORDER BY x) AS i, count(*) OVER wiki AS n,
           CAST(sum(x) OVER wiki AS BIGINT) AS total, sum(x) OVER (wiki ORDER BY x DESC, "user") - x AS above
    FROM counts
    WINDOW wiki AS (PARTITION BY domain)
)
SELECT domain, n AS editors, total AS edit_count, sum((2 * i - n - 1) * x) / (n * total) AS gini,
       max(x) / total AS top_share, count(*) FILTER (2 * above < total) AS editors_for_half
FROM ranked
GROUP BY domain, n, total
