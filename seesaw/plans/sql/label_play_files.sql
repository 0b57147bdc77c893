-- uses: csv_play_files, ingest_play_files
WITH laid_out AS (
    SELECT path, game_id, home_abbr, CASE
        WHEN list_has_all(header, ['SCORE', 'VISITORSCORE']) THEN 'scores'
        WHEN list_contains(header, 'SCOREMARGIN') THEN 'text' ELSE 'none' END AS layout
    FROM csv_play_files
), worded AS (
    SELECT *, list_filter(string_split(score_margin, ' '), lambda word: word <> '') AS words
    FROM ingest_play_files JOIN laid_out USING (path, game_id) WHERE NOT rejected
), numbered AS (
    SELECT *, CASE WHEN regexp_full_match(words[-1], '[+-]?[0-9]{1,9}') THEN try_cast(words[-1] AS BIGINT) END AS number
    FROM worded
), readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(home_score, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')
            THEN try_cast(home_score AS DOUBLE) END AS home,
        CASE WHEN regexp_full_match(away_score, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')
            THEN try_cast(away_score AS DOUBLE) END AS away,
        CASE WHEN words = ['TIE'] THEN 0
            WHEN len(words) > 1 AND words[1] <> home_abbr THEN -number ELSE number END AS stated
    FROM numbered
), margins AS (
    SELECT path, seq, CASE layout
        WHEN 'scores' THEN
            coalesce(last_value(home IGNORE NULLS) OVER so_far, 0)
                - coalesce(last_value(away IGNORE NULLS) OVER so_far, 0)
        WHEN 'text' THEN coalesce(last_value(stated IGNORE NULLS) OVER so_far, 0) END AS margin
    FROM readings
    WINDOW so_far AS (PARTITION BY path ORDER BY seq)
), measured AS (
    SELECT path,
        trunc(max(margin))::BIGINT AS home_max_lead,
        trunc(abs(min(margin)))::BIGINT AS away_max_lead,
        home_max_lead >= 5 AND away_max_lead >= 5 AS both_teams_led_5plus,
        count(*) FILTER (margin * earlier < 0) AS total_lead_changes,
        stddev_pop(margin) AS game_volatility_score
    FROM (SELECT *, lag(nullif(margin, 0) IGNORE NULLS) OVER (PARTITION BY path ORDER BY seq) AS earlier FROM margins)
    WHERE margin IS NOT NULL GROUP BY path
)
SELECT path, game_id, layout,
    both_teams_led_5plus, home_max_lead, away_max_lead, total_lead_changes, game_volatility_score,
    5::BIGINT AS threshold
FROM laid_out LEFT JOIN measured USING (path)
