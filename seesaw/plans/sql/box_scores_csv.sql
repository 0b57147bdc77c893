-- uses: current_box_players, current_box_teams
SELECT game_id, player_id, team_id, nullif(remark, '') AS remark,
    pts, fga, fgm, fg3m, fta, ftm, oreb, dreb, ast, tov, stl, blk, pf, team_pts
FROM current_box_players
LEFT JOIN (SELECT game_id, team_id, pts AS team_pts FROM current_box_teams) USING (game_id, team_id)
