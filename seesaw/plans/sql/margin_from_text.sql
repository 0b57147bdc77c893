-- uses: carried_scores
SELECT game_id, seq, text_margin AS margin, cumulative_lead FROM carried_scores WHERE is_current AND has_text
