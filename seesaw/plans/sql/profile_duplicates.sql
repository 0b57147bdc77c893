SELECT dataset, n_rows, n_rows - n_distinct AS n_duplicates, 100 * n_duplicates / nullif(n_rows, 0) AS duplicate_pct
FROM (VALUES
    ('game_features', (SELECT count(*) FROM game_features),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM game_features))),
    ('games', (SELECT count(*) FROM games), (SELECT count(*) FROM (SELECT DISTINCT * FROM games))),
    ('team_games', (SELECT count(*) FROM team_games), (SELECT count(*) FROM (SELECT DISTINCT * FROM team_games))),
    ('plays', (SELECT count(*) FROM plays), (SELECT count(*) FROM (SELECT DISTINCT * FROM plays))),
    ('box_players', (SELECT count(*) FROM box_players), (SELECT count(*) FROM (SELECT DISTINCT * FROM box_players)))
) sizes(dataset, n_rows, n_distinct)
