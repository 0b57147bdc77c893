-- uses: numeric_cells
SELECT dataset, column_name, count(*) FILTER (value NOT BETWEEN lower_bound AND upper_bound) AS n_outliers,
    100 * n_outliers / count(*) AS outlier_pct, lower_bound, upper_bound
FROM numeric_cells
JOIN (
    SELECT dataset, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM numeric_cells GROUP BY dataset, column_name
) USING (dataset, column_name)
WHERE dataset <> 'box_players'
GROUP BY dataset, column_name, lower_bound, upper_bound HAVING n_outliers > 0
