-- uses: raw_events
-- DuckDB lower-cases letter by letter, so the two rules that depend on context are applied first:
-- the dotted capital I and the sigma at the end of a word.
WITH lowered AS (
    SELECT event_day,
           lower(regexp_replace(replace(comment, 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')) AS text
    FROM raw_events
    WHERE is_human_edit AND event_time IS NOT NULL
),
daily AS (
    SELECT event_day, term, count(*) AS mentions
    FROM (SELECT event_day, unnest(list_distinct(regexp_extract_all(text, '\p{L}+'))) AS term FROM lowered)
    GROUP BY ALL
),
scored AS (
    SELECT today.*, CAST(coalesce(sum(earlier.mentions), 0) AS BIGINT) AS prior_mentions,
           7 * (today.mentions + 1) / (prior_mentions + 7) AS score
    FROM daily AS today
    LEFT JOIN daily AS earlier
           ON earlier.term = today.term AND today.event_day - earlier.event_day BETWEEN 1 AND 7
    WHERE today.mentions >= 5
    GROUP BY today.event_day, today.term, today.mentions
)
SELECT event_day,
       CAST(row_number() OVER (PARTITION BY event_day ORDER BY score DESC, mentions DESC, term) AS INTEGER) AS place,
       term, mentions, prior_mentions, score
FROM scored
QUALIFY place <= 20
