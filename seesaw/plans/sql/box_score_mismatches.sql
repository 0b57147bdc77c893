-- uses: current_box_teams, current_box_players
WITH team_totals AS (
    UNPIVOT current_box_teams ON COLUMNS(* EXCLUDE (game_id, team_id, fetched_at)) INTO NAME statistic VALUE team_total
), player_counts AS (
    UNPIVOT current_box_players ON COLUMNS(* EXCLUDE (game_id, team_id, player_id, remark, fetched_at))
    INTO NAME statistic VALUE player_count
)
SELECT game_id, team_id, statistic, team_total, sum(player_count)::BIGINT AS players_total
FROM team_totals JOIN player_counts USING (game_id, team_id, statistic)
GROUP BY game_id, team_id, statistic, team_total
HAVING team_total <> players_total
