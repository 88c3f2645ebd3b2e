-- The day of the most recent recorded run: latest updated_at as an instant, ties to the greatest day.
SELECT last_processed_dt AS run_dt, true AS from_marker
FROM run_markers
ORDER BY CAST(updated_at AS TIMESTAMPTZ) DESC, last_processed_dt DESC
LIMIT 1
