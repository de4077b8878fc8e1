-- uses: all_events, topic_events
SELECT capture_id, count(route) AS messages, count(route) - count(meta_id) AS unidentified,
       count(DISTINCT meta_id) AS event_ids,
       count(DISTINCT meta_id) FILTER (arrived IS NULL) AS lost_ids,
       lost_ids / nullif(event_ids, 0) AS loss_rate
FROM feed_captures
LEFT JOIN all_events ON route = 'feed' AND holder = capture_id
LEFT JOIN (SELECT DISTINCT meta_id, true AS arrived FROM topic_events) USING (meta_id)
GROUP BY capture_id
