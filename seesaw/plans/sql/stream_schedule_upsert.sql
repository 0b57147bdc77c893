-- uses: current_schedule
SELECT * FROM current_schedule
