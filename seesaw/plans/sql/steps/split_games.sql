-- The distinct labelled games with their position in time and their split.
SELECT *, CASE
    WHEN position <= floor(n * 0.7::DOUBLE) THEN 'train'
    WHEN position <= floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT *, row_number() OVER (ORDER BY game_date, game_id) AS position, count(*) OVER () AS n
    FROM (SELECT DISTINCT game_id, game_date, both_teams_led_5plus AS y_true FROM game_features)
    WHERE y_true IS NOT NULL
)
