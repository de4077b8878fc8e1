-- uses: located_hourly_counts
WITH scored AS (
    SELECT now.domain, now.event_hour, now.edit_count,
           avg(coalesce(earlier.edit_count, 0)) AS baseline_mean,
           stddev_pop(coalesce(earlier.edit_count, 0)) AS baseline_sd,
           (now.edit_count - baseline_mean) / greatest(baseline_sd, 1) AS z_score
    FROM (SELECT *, unnest(range(1, 25)) AS hours_back FROM located_hourly_counts WHERE edit_count >= 5) AS now
    LEFT JOIN located_hourly_counts AS earlier
           ON earlier.domain = now.domain AND earlier.event_hour = now.event_hour - to_hours(hours_back)
    GROUP BY now.domain, now.event_hour, now.edit_count
)
SELECT * FROM scored WHERE round(z_score, 11) > 3
