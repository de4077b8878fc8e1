-- uses: hourly_edit_counts
SELECT * FROM hourly_edit_counts
