-- uses: landed_lines
WITH listed AS (
    SELECT texts[list_position(header, 'GAME_ID')] AS game_id, string_split(path, '/')[1] AS season,
        texts[list_position(header, 'SEASON_TYPE')] AS season_type,
        texts[list_position(header, 'GAME_DATE')] AS date_text,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END AS game_date,
        texts[list_position(header, 'MATCHUP')] AS matchup,
        upper(regexp_extract_all(matchup, '[^ ]+')[if(contains(matchup, '@'), -1, 1)]) AS home_abbr
    FROM landed_lines WHERE NOT is_play_file AND name GLOB 'games_*.csv'
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY path DESC, seq) = 1
), chosen AS (
    SELECT * FROM landed_lines SEMI JOIN (
        SELECT is_play_file, path FROM landed_lines GROUP BY is_play_file, name, path
        QUALIFY row_number() OVER (PARTITION BY is_play_file, name ORDER BY count(*) DESC, path DESC) = 1
    ) USING (is_play_file, path)
), sizes AS (
    SELECT is_play_file, name, count(*) AS n,
        sum(try_cast(regexp_extract(texts[list_position(header, 'PTS')], '^([0-9]{1,9})(\.0)?$', 1) AS BIGINT)) AS pts
    FROM chosen GROUP BY ALL
), readings AS (
    SELECT game_id, seq, header,
        list_transform(['SCORE', 'VISITORSCORE'], lambda side: try_cast(
            regexp_extract(texts[list_position(header, side)], '^ *[+-]?[0-9]{1,9}(\.[0-9]+)? *$') AS DOUBLE
        )) AS scores,
        regexp_extract_all(texts[list_position(header, 'SCOREMARGIN')], '[^ ]+') AS words,
        try_cast(regexp_extract(words[-1], '^[+-]?[0-9]{1,9}$') AS BIGINT) AS number,
        CASE WHEN words = ['TIE'] THEN 0
            WHEN len(words) > 1 AND words[1] <> home_abbr THEN -number ELSE number END AS stated
    FROM listed JOIN chosen ON is_play_file AND name = game_id || '.csv'
), margins AS (
    SELECT game_id, seq, CASE
        WHEN list_has_all(header, ['SCORE', 'VISITORSCORE']) THEN
            coalesce(last_value(scores[1] IGNORE NULLS) OVER so_far, 0)
                - coalesce(last_value(scores[2] IGNORE NULLS) OVER so_far, 0)
        WHEN list_contains(header, 'SCOREMARGIN') THEN coalesce(last_value(stated IGNORE NULLS) OVER so_far, 0)
        END AS margin
    FROM readings
    WINDOW so_far AS (PARTITION BY game_id ORDER BY seq)
), measured AS (
    SELECT game_id,
        trunc(max(margin))::BIGINT AS home_max_lead,
        trunc(abs(min(margin)))::BIGINT AS away_max_lead,
        count(*) FILTER (margin * earlier < 0) AS total_lead_changes,
        stddev_pop(margin) AS game_volatility_score
    FROM (
        SELECT *, lag(nullif(margin, 0) IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY seq) AS earlier FROM margins
    )
    WHERE margin IS NOT NULL GROUP BY game_id
)
SELECT game_id, season, season_type, game_date, home_abbr,
    coalesce(play.n, 0) AS play_rows, coalesce(team.n, 0) AS box_team_rows, coalesce(player.n, 0) AS box_player_rows,
    team.pts::BIGINT AS team_pts, player.pts::BIGINT AS player_pts,
    home_max_lead >= 5 AND away_max_lead >= 5 AS both_teams_led_5plus, measured.* EXCLUDE game_id
FROM listed
LEFT JOIN measured USING (game_id)
LEFT JOIN sizes play ON play.is_play_file AND play.name = game_id || '.csv'
LEFT JOIN sizes team ON NOT team.is_play_file AND team.name = game_id || '_team.csv'
LEFT JOIN sizes player ON NOT player.is_play_file AND player.name = game_id || '_players.csv'
