-- uses: game_labels
WITH measured AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (game_id, both_teams_led_5plus, threshold))::DOUBLE FROM game_labels)
    ON COLUMNS(*) INTO NAME measure VALUE x
), ranges AS (
    SELECT measure, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measured GROUP BY measure
), counts AS (
    SELECT measure, least(floor((x - lo) * 20 / (hi - lo)), 19)::INTEGER AS bin, count(*) AS games
    FROM measured JOIN ranges USING (measure) GROUP BY ALL
)
SELECT measure, bin, lo + bin * (hi - lo) / 20 AS bin_start, lo + (bin + 1) * (hi - lo) / 20 AS bin_end,
    coalesce(games, 0) AS games
FROM (SELECT *, unnest(range(20))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (measure, bin)
