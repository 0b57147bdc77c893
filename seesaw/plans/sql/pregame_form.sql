-- uses: current_sides, build_team_form
SELECT side.game_id, side.team_id, side.game_date, side.is_home, form.game_id AS form_game_id,
    efg_pct_l10, tov_pct_l10, orb_pct_l10, ftr_l10, pts_l10, win_pct, std_point_diff, close_game_pct,
    blowout_pct, pace_l10, offensive_rating_l10, defensive_rating_l10, current_streak
FROM current_sides side
ASOF LEFT JOIN (
    SELECT * FROM build_team_form QUALIFY game_id = max(game_id) OVER (PARTITION BY team_id, season, game_date)
) form ON form.team_id = side.team_id AND form.season = side.season AND side.game_date > form.game_date
