-- uses: carried_scores
SELECT game_id, seq, home_points, away_points, margin FROM carried_scores WHERE is_current AND has_scores
