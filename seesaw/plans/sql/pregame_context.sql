-- uses: matchup_features, pregame_form, current_logs, rolling_lead_profile, comeback_rate
-- uses: travel_distance, absence_impact, head_to_head, game_labels
WITH previous AS (
    SELECT game_id AS form_game_id, team_id, game_date AS played_on,
        lead_change_frequency, avg_largest_lead, comeback_rate.comeback_rate
    FROM current_logs JOIN rolling_lead_profile USING (game_id, team_id) JOIN comeback_rate USING (game_id, team_id)
), sides AS (
    SELECT game_id, team_id, (pregame_form.game_date - played_on - 1)::INTEGER AS rest_days,
        coalesce(rest_days = 0, false) AS back_to_back,
        lead_change_frequency, avg_largest_lead, comeback_rate, distance_km, absent_share
    FROM pregame_form
    LEFT JOIN previous USING (form_game_id, team_id)
    JOIN travel_distance USING (game_id, team_id)
    JOIN absence_impact USING (game_id, team_id)
), history AS (
    SELECT game.game_id, count(met.game_id) AS meetings, avg(both_teams_led_5plus::INTEGER) AS both_led_rate
    FROM matchup_features game
    LEFT JOIN (SELECT * FROM head_to_head LEFT JOIN game_labels USING (game_id)) met
        ON low_team_id = least(home_team_id, away_team_id) AND high_team_id = greatest(home_team_id, away_team_id)
        AND met.game_date < game.game_date
    GROUP BY game.game_id
)
SELECT * FROM (SELECT game_id, game_date, home_team_id, away_team_id FROM matchup_features)
JOIN (SELECT game_id, COLUMNS(* EXCLUDE game_id) AS 'home_\0' FROM sides) USING (game_id, home_team_id)
JOIN (SELECT game_id, COLUMNS(* EXCLUDE game_id) AS 'away_\0' FROM sides) USING (game_id, away_team_id)
JOIN history USING (game_id)
