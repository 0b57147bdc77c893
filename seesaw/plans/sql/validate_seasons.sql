-- uses: current_schedule
WITH parsed AS (
    SELECT game_id, season, try_cast(regexp_extract(season, '^[0-9]{4}') AS INTEGER) AS first_year FROM current_schedule
), checked AS (
    SELECT *, coalesce(length(season) IN (7, 9) AND season IN (
        printf('%04d-%02d', first_year, (first_year + 1) % 100), printf('%04d-%04d', first_year, first_year + 1)
    ), false) AS is_valid
    FROM parsed
)
SELECT game_id, season,
    CASE WHEN is_valid THEN first_year END AS start_year,
    CASE WHEN is_valid THEN first_year + 1 END AS end_year, is_valid
FROM checked
