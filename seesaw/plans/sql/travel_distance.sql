-- uses: current_sides
WITH hosted AS (
    SELECT *, CASE WHEN sum(is_home) OVER game = 1 THEN max(team_id) FILTER (is_home = 1) OVER game END AS host_team_id
    FROM current_sides WINDOW game AS (PARTITION BY game_id)
), places AS (
    SELECT DISTINCT team_id, valid_from,
        CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
            THEN [radians(latitude), radians(longitude)] END AS place
    FROM arenas
), legs AS (
    SELECT side.game_id, side.team_id, host.place AS b,
        if(row_number() OVER tour = 1, own.place, lag(host.place) OVER tour) AS a
    FROM (SELECT * FROM hosted WHERE season IS NOT NULL AND game_date IS NOT NULL) side
    ASOF LEFT JOIN places own ON own.team_id = side.team_id AND side.game_date >= own.valid_from
    ASOF LEFT JOIN places host ON host.team_id = side.host_team_id AND side.game_date >= host.valid_from
    WINDOW tour AS (PARTITION BY side.team_id, season ORDER BY game_date, game_id)
)
SELECT game_id, team_id, game_date, host_team_id,
    2 * 6371 * asin(sqrt(sin((b[1] - a[1]) / 2) ** 2 + cos(a[1]) * cos(b[1]) * sin((b[2] - a[2]) / 2) ** 2))
        AS distance_km
FROM hosted LEFT JOIN legs USING (game_id, team_id)
