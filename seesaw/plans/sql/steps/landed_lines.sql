-- The kept lines of all landed files, with the name of their file, its header and their unquoted fields.
WITH files AS (
    SELECT path, is_play_file, string_split(path, '/')[-1] AS name,
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS lines,
        string_split(lines[1], ',') AS header
    FROM (
        SELECT path, content, false AS is_play_file FROM landed_files
        UNION ALL SELECT path, content, true FROM play_files
    )
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    ) AS texts
    FROM (SELECT * EXCLUDE lines, generate_subscripts(lines, 1) - 1 AS seq, unnest(lines) AS line FROM files)
    WHERE seq > 0 AND regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
)
SELECT * EXCLUDE line FROM split
WHERE len(texts) <= len(header) AND (is_play_file OR texts[list_position(header, 'GAME_ID')] IS NOT NULL)
