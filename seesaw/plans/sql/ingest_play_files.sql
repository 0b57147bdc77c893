-- uses: csv_play_files
WITH numbered AS (
    SELECT path, game_id, header, generate_subscripts(lines, 1) - 1 AS seq, unnest(lines) AS line FROM csv_play_files
), split AS (
    SELECT *,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
        NOT regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') OR len(fields) > len(header) AS rejected
    FROM numbered WHERE seq > 0
), unquoted AS (
    SELECT *, CASE WHEN NOT rejected THEN list_transform(
        fields, lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    ) END AS texts
    FROM split
)
SELECT path, seq, game_id,
    texts[list_position(header, 'SCORE')] AS home_score,
    texts[list_position(header, 'VISITORSCORE')] AS away_score,
    texts[list_position(header, 'SCOREMARGIN')] AS score_margin,
    texts[list_position(header, 'DESCRIPTION')] AS description,
    rejected
FROM unquoted
