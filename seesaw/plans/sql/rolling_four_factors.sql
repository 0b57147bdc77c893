-- uses: paired_logs
SELECT game_id, team_id,
    avg(if(fga > 0, (fgm + 0.5::DOUBLE * fg3m) / fga, 0)) OVER recent AS efg_pct_l10,
    avg(if(fga + 0.44::DOUBLE * fta + tov > 0, tov / (fga + 0.44::DOUBLE * fta + tov), 0)) OVER recent AS tov_pct_l10,
    avg(if(oreb + dreb_opp > 0, oreb / (oreb + dreb_opp), 0)) OVER recent AS orb_pct_l10,
    avg(if(fga > 0, ftm / fga, 0)) OVER recent AS ftr_l10
FROM paired_logs
WINDOW recent AS (PARTITION BY team_id, season ORDER BY game_date, game_id ROWS 9 PRECEDING)
