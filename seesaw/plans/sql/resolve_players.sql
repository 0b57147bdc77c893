-- uses: current_plays
SELECT player_name, min(player_id) AS player_id, count(player_id) AS candidates, play_rows
FROM (SELECT player_name, count(*) AS play_rows FROM current_plays WHERE player_name IS NOT NULL GROUP BY player_name)
LEFT JOIN players ON lower(full_name) = lower(player_name)
GROUP BY player_name, play_rows
