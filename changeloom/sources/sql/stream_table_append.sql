SELECT meta.id AS meta_id, meta.dt AS meta_dt, meta.domain AS meta_domain, * EXCLUDE (meta)
FROM batch_changes
