SELECT meta.dt AS meta_dt, meta.domain AS domain FROM stream_changes
