-- uses: hourly_edit_counts
SELECT row_number() OVER (ORDER BY event_hour NULLS FIRST, domain NULLS FIRST) AS place, *
FROM hourly_edit_counts
