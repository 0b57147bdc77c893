SELECT *, greatest(plays_at, box_teams_at, box_players_at) AS complete_at
FROM (SELECT game_id, min(fetched_at) AS plays_at FROM plays GROUP BY game_id)
JOIN (SELECT game_id, min(fetched_at) AS box_teams_at FROM box_teams GROUP BY game_id) USING (game_id)
JOIN (SELECT game_id, min(fetched_at) AS box_players_at FROM box_players GROUP BY game_id) USING (game_id)
