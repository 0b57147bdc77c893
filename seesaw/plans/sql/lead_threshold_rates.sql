-- uses: game_labels
SELECT threshold, count(*) AS labelled_games,
    count(*) FILTER (home_max_lead >= threshold AND away_max_lead >= threshold) AS both_led_games,
    both_led_games / labelled_games AS both_led_rate
FROM (
    SELECT home_max_lead, away_max_lead, unnest(range(1, 21))::INTEGER AS threshold
    FROM game_labels WHERE home_max_lead IS NOT NULL
)
GROUP BY threshold
