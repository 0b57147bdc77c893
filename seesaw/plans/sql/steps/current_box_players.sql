-- The distinct rows of each game's latest fetch.
SELECT DISTINCT * FROM box_players
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_id)
