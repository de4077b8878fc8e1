-- uses: raw_events
-- By brute force, to check the prefix filter on small data.
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY domain, title) AS editors
    FROM (SELECT DISTINCT domain, title, "user" FROM raw_events WHERE is_human_edit AND has_page)
)
SELECT a.domain, a.title AS title_a, b.title AS title_b, count(*) AS shared_editors,
       count(*) / sqrt(a.editors * b.editors) AS cosine
FROM links AS a
JOIN links AS b ON a.domain = b.domain AND a."user" = b."user" AND a.title < b.title
GROUP BY a.domain, a.title, b.title, a.editors, b.editors
HAVING count(*) >= 3
