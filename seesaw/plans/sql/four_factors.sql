-- uses: current_box_teams
SELECT game_id, team_id,
    if(fga = 0, 0, (fgm + 0.5::DOUBLE * fg3m) / fga) AS efg_pct,
    if(fga + 0.44::DOUBLE * fta + tov = 0, 0, tov / (fga + 0.44::DOUBLE * fta + tov)) AS tov_pct,
    if(sides <> 2 OR oreb + dreb_opp = 0, 0, oreb / (oreb + dreb_opp)) AS orb_pct,
    if(fga = 0, 0, ftm / fga) AS ftr
FROM (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS sides,
        coalesce(lag(dreb) OVER pair, lead(dreb) OVER pair) AS dreb_opp
    FROM current_box_teams
    WINDOW pair AS (PARTITION BY game_id ORDER BY team_id)
)
