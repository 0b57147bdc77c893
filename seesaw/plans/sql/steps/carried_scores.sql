-- Every distinct play of every fetch with the scores and the margin text carried forward.
WITH worded AS (
    SELECT *, list_filter(string_split(score_margin, ' '), lambda word: word <> '') AS words
    FROM (SELECT DISTINCT * FROM plays)
), numbered AS (
    SELECT *, CASE WHEN regexp_full_match(words[-1], '[+-]?[0-9]{1,9}') THEN try_cast(words[-1] AS BIGINT) END AS number
    FROM worded
), readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(home_score, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')
            THEN try_cast(home_score AS DOUBLE) END AS home,
        CASE WHEN regexp_full_match(away_score, ' *[+-]?[0-9]{1,9}(\.[0-9]+)? *')
            THEN try_cast(away_score AS DOUBLE) END AS away,
        CASE WHEN words = ['TIE'] THEN 0
            WHEN len(words) > 1 AND words[1] <> home_abbr THEN -number ELSE number END AS stated
    FROM numbered
)
SELECT *, CASE WHEN has_scores THEN home_points - away_points WHEN has_text THEN text_margin END AS margin
FROM (
    SELECT game_id, fetched_at, seq,
        fetched_at = max(fetched_at) OVER (PARTITION BY game_id) AS is_current,
        bool_or(coalesce(home_score, away_score) IS NOT NULL) OVER (PARTITION BY game_id, fetched_at) AS has_scores,
        bool_or(score_margin IS NOT NULL) OVER (PARTITION BY game_id, fetched_at) AS has_text,
        coalesce(last_value(home IGNORE NULLS) OVER so_far, 0) AS home_points,
        coalesce(last_value(away IGNORE NULLS) OVER so_far, 0) AS away_points,
        coalesce(last_value(stated IGNORE NULLS) OVER so_far, 0) AS text_margin,
        coalesce(sum(number) FILTER (len(words) > 1) OVER so_far, 0)::BIGINT AS cumulative_lead
    FROM readings
    WINDOW so_far AS (PARTITION BY game_id, fetched_at ORDER BY seq)
)
