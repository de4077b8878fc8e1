-- uses: all_events, payload_members
WITH numbers AS (
    SELECT route, holder, position,
           CASE WHEN json_type(value, 'old') LIKE '%INT' THEN TRY_CAST(value ->> 'old' AS BIGINT) END AS old_no,
           CASE WHEN json_type(value, 'new') LIKE '%INT' THEN TRY_CAST(value ->> 'new' AS BIGINT) END AS new_no
    FROM payload_members WHERE key = 'revision' AND kind = 'OBJECT'
),
pooled AS (
    SELECT * FROM all_events JOIN numbers USING (route, holder, position) WHERE new_no IS NOT NULL
),
revisions AS (
    SELECT domain, title,
           lag(new_no) OVER (PARTITION BY domain, title ORDER BY new_no) AS previous_revision,
           max(old_no) AS missing_revision, new_no AS next_revision, min(event_time) AS resumed_at
    FROM pooled WHERE type IN ('edit', 'new') AND has_page
    GROUP BY domain, title, new_no
)
SELECT * FROM revisions
WHERE previous_revision < missing_revision AND missing_revision < next_revision
  AND NOT EXISTS (FROM pooled WHERE pooled.domain = revisions.domain AND new_no = missing_revision)
