-- uses: all_events
SELECT meta_id, first(payload ORDER BY holder, position) AS payload
FROM all_events
WHERE route = 'archive' AND meta_id IS NOT NULL
  AND meta_id NOT IN (SELECT meta.id FROM stream_changes WHERE meta.id IS NOT NULL)
GROUP BY meta_id
