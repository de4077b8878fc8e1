SELECT lag(arrival) OVER (ORDER BY arrival) AS silent_from, arrival AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT record_time AT TIME ZONE 'UTC' AS arrival FROM topic_records)
QUALIFY silent_seconds > 30
