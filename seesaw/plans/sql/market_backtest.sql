-- uses: judged_predictions
WITH bets AS (
    SELECT * FROM judged_predictions JOIN (SELECT DISTINCT game_id, model, scored_at FROM prediction_log)
        USING (game_id, model)
    WHERE y_prob > 0.6::DOUBLE AND y_pred IS NOT NULL
), standing AS (
    SELECT game_id, model, bookmaker, if(y_pred, odds_yes, odds_no) AS offer
    FROM bets JOIN odds_quotes USING (game_id) WHERE quoted_at <= scored_at
    QUALIFY row_number() OVER (PARTITION BY game_id, model, bookmaker ORDER BY quoted_at DESC) = 1
), best AS (
    SELECT game_id, model, count(*) AS offered, first(bookmaker ORDER BY offer DESC, bookmaker) AS bookmaker,
        max(offer) AS odds
    FROM standing WHERE offer <= -100 OR offer >= 100 GROUP BY game_id, model
)
SELECT game_id, model, split, y_pred, y_pred = y_true AS won, coalesce(offered, 0) AS offers, bookmaker, odds,
    CASE WHEN odds IS NULL THEN 0 WHEN NOT won THEN -100 WHEN odds > 0 THEN odds ELSE -10000 / odds END AS profit
FROM bets LEFT JOIN best USING (game_id, model)
