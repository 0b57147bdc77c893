-- uses: current_schedule
SELECT * EXCLUDE (fetched_at) FROM current_schedule
