-- uses: current_box_players, dated_sides
SELECT game_id, team_id,
    count(*) AS players_listed,
    count(*) FILTER (absent) AS players_out,
    coalesce(sum(usual_pts) FILTER (absent), 0) AS missing_pts,
    missing_pts / nullif(sum(usual_pts), 0) AS missing_pts_share
FROM (
    SELECT game_id, team_id,
        coalesce(pts, fga, fgm, fg3m, fta, ftm, oreb, dreb, ast, tov, stl, blk, pf) IS NULL AS absent,
        avg(pts) FILTER (season IS NOT NULL AND game_date IS NOT NULL) OVER (
            PARTITION BY player_id, team_id, season ORDER BY game_date NULLS FIRST, game_id
            ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
        ) AS usual_pts
    FROM current_box_players
    LEFT JOIN dated_sides USING (game_id, team_id)
)
GROUP BY game_id, team_id
