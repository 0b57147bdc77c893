-- uses: current_box_players, dated_sides
WITH sides AS (
    SELECT * FROM dated_sides
    FULL JOIN (SELECT DISTINCT game_id, team_id FROM current_box_players) USING (game_id, team_id)
), scored AS (
    SELECT team_id, season, game_date, player_id, pts FROM current_box_players JOIN sides USING (game_id, team_id)
), reported_out AS (
    SELECT game_id, team_id, list(player_id) AS players
    FROM (
        SELECT DISTINCT * FROM injury_reports JOIN sides USING (game_id, team_id) WHERE reported_at < game_date
        QUALIFY reported_at = max(reported_at) OVER (PARTITION BY game_id, player_id)
    )
    WHERE lower(trim(status)) = 'out' GROUP BY game_id, team_id
), totals AS (
    SELECT game_id, side.team_id, side.game_date, coalesce(len(players), 0) AS players_out,
        coalesce(sum(pts) FILTER (list_contains(players, player_id)), 0)::BIGINT AS absent_pts,
        coalesce(sum(pts), 0)::BIGINT AS earlier_pts
    FROM (SELECT * FROM sides LEFT JOIN reported_out USING (game_id, team_id)) side
    LEFT JOIN scored
        ON scored.team_id = side.team_id AND scored.season = side.season AND scored.game_date < side.game_date
    GROUP BY ALL
)
SELECT *, CASE WHEN earlier_pts > 0 THEN absent_pts / earlier_pts END AS absent_share FROM totals
