-- uses: carried_scores
SELECT game_id, seq, row_number() OVER (PARTITION BY game_id ORDER BY seq) AS change_no,
    if(margin > 0, 'home', 'away') AS leader
FROM (
    SELECT * FROM carried_scores WHERE is_current AND margin <> 0
    QUALIFY sign(margin) <> sign(lag(margin) OVER (PARTITION BY game_id ORDER BY seq))
)
