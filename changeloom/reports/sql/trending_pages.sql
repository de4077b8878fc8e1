-- uses: human_page_edits
WITH daily AS (
    SELECT event_day, domain, title, count(DISTINCT "user") AS editors FROM human_page_edits GROUP BY ALL
),
scored AS (
    SELECT today.*, CAST(coalesce(sum(earlier.editors), 0) AS BIGINT) AS prior_editors,
           7 * (today.editors + 1) / (prior_editors + 7) AS score
    FROM daily AS today
    LEFT JOIN daily AS earlier
           ON earlier.domain = today.domain AND earlier.title = today.title
          AND today.event_day - earlier.event_day BETWEEN 1 AND 7
    WHERE today.editors >= 3
    GROUP BY today.event_day, today.domain, today.title, today.editors
)
SELECT event_day,
       CAST(row_number() OVER (
           PARTITION BY event_day ORDER BY score DESC, editors DESC, domain, title) AS INTEGER) AS place,
       domain, title, editors, prior_editors, score
FROM scored
QUALIFY place <= 20
