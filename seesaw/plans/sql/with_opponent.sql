-- uses: paired_logs
SELECT game_id, team_id, pts, oreb, opp_team_id, pts_allowed, dreb_opp FROM paired_logs
