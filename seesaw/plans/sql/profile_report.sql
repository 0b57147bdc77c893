-- uses: profile_missing, profile_duplicates, profile_ranges, profile_outliers
SELECT dataset, column_name, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics))::DOUBLE AS value
FROM (
    SELECT dataset, '*' AS column_name, MAP {
        'n_rows': n_rows, 'n_cols': 13, 'n_duplicates': n_duplicates, 'duplicate_pct': duplicate_pct,
        'total_missing': (SELECT coalesce(sum(missing), 0) FROM profile_missing WHERE dataset = 'game_features'),
        'n_string': 1, 'n_date': 1, 'n_boolean': 1, 'n_int': 2, 'n_bigint': 1, 'n_double': 7
    } AS metrics
    FROM profile_duplicates
    UNION ALL
    SELECT dataset, column_name, MAP {'missing_pct': missing_pct} FROM profile_missing
    UNION ALL
    SELECT dataset, column_name,
        MAP {'min_value': min_value, 'max_value': max_value, 'mean_value': mean_value, 'std_value': std_value}
    FROM profile_ranges
    UNION ALL
    SELECT dataset, column_name,
        MAP {'n_outliers': n_outliers, 'outlier_pct': outlier_pct,
            'lower_bound': lower_bound, 'upper_bound': upper_bound}
    FROM profile_outliers
)
WHERE dataset = 'game_features'
