-- uses: topic_events
SELECT creation.partition_id AS new_partition, creation.record_offset AS new_offset,
       edit.partition_id AS edit_partition, edit.record_offset AS edit_offset,
       domain, title, creation.event_time AS created_at, edit.event_time AS edited_at,
       creation."user" = edit."user" AS same_user
FROM topic_events AS creation
JOIN topic_events AS edit USING (domain, title)
WHERE creation.type = 'new' AND edit.type = 'edit'
  AND edit.event_time BETWEEN creation.event_time AND creation.event_time + INTERVAL 60 MINUTE
