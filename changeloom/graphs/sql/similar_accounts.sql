-- uses: raw_events
-- By brute force, to check the prefix filter on small data.
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY "user") AS pages
    FROM (SELECT DISTINCT domain, title, "user" FROM raw_events WHERE is_human_edit AND has_page)
    QUALIFY pages >= 5
)
SELECT a."user" AS user_a, b."user" AS user_b, count(*) AS shared_pages,
       count(*) / (a.pages + b.pages - count(*)) AS jaccard
FROM links AS a
JOIN links AS b ON a.domain = b.domain AND a.title = b.title AND a."user" < b."user"
GROUP BY a."user", b."user", a.pages, b.pages
HAVING jaccard >= 0.5
