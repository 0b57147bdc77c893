-- uses: numeric_columns, numeric_cells
SELECT dataset, column_name, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM numeric_columns LEFT JOIN numeric_cells USING (dataset, column_name)
GROUP BY dataset, column_name
