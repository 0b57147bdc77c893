-- The landed CSV files with their non-empty lines and their header.
SELECT path, home_abbr, string_split(path, '/')[-1][:-5] AS game_id,
    list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS lines,
    string_split(lines[1], ',') AS header
FROM play_files WHERE ends_with(path, '.csv')
