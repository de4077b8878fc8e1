-- uses: raw_events
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS editors
    FROM (SELECT DISTINCT domain, "user" FROM raw_events WHERE is_human_edit AND domain IS NOT NULL)
)
SELECT a.domain AS domain_a, b.domain AS domain_b, a.editors AS editors_a, b.editors AS editors_b,
       count(*) AS shared_editors, count(*) / (a.editors + b.editors - count(*)) AS jaccard
FROM members AS a
JOIN members AS b ON a."user" = b."user" AND a.domain < b.domain
GROUP BY 1, 2, 3, 4
