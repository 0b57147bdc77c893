-- uses: paired_logs
SELECT game_id, team_id,
    fga - oreb + tov + 0.44::DOUBLE * fta AS possessions,
    if(minutes = 0, 0, possessions / minutes * 48) AS pace,
    if(possessions = 0, 0, pts / possessions * 100) AS offensive_rating,
    if(possessions = 0, 0, pts_allowed / possessions * 100) AS defensive_rating
FROM paired_logs
