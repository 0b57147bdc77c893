-- uses: pregame_form
WITH paired AS (
    SELECT game_id, h.game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
        h.efg_pct_l10 - a.efg_pct_l10 AS efg_pct_l10_diff,
        h.tov_pct_l10 - a.tov_pct_l10 AS tov_pct_l10_diff,
        h.orb_pct_l10 - a.orb_pct_l10 AS orb_pct_l10_diff,
        h.ftr_l10 - a.ftr_l10 AS ftr_l10_diff,
        abs(h.pts_l10 - a.pts_l10) AS competitive_balance,
        abs(h.win_pct - a.win_pct) AS win_pct_diff,
        if(win_pct_diff < 0.15::DOUBLE, 1, 0)::DOUBLE AS evenly_matched,
        h.std_point_diff + a.std_point_diff AS combined_volatility,
        (h.close_game_pct + a.close_game_pct) / 2 AS combined_close_game_pct,
        (h.pace_l10 + a.pace_l10) / 2 AS combined_pace,
        abs(h.pace_l10 - a.pace_l10) AS pace_diff,
        h.offensive_rating_l10 - a.defensive_rating_l10 AS home_off_vs_away_def,
        a.offensive_rating_l10 - h.defensive_rating_l10 AS away_off_vs_home_def,
        (h.blowout_pct + a.blowout_pct) / 2 AS combined_blowout_pct,
        (h.current_streak - a.current_streak)::DOUBLE AS momentum_diff
    FROM pregame_form h JOIN pregame_form a USING (game_id)
    WHERE h.is_home = 1 AND a.is_home = 0
        AND game_id IN (SELECT game_id FROM pregame_form GROUP BY game_id HAVING count(*) = 2)
)
SELECT game_id, game_date, home_team_id, away_team_id,
    CASE WHEN abs(COLUMNS(* EXCLUDE (game_id, game_date, home_team_id, away_team_id))) <= 1e-9 THEN 0
        ELSE COLUMNS(* EXCLUDE (game_id, game_date, home_team_id, away_team_id)) END
FROM paired
