-- uses: feature_cells
WITH sorted AS (
    SELECT feature, coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), []) AS known
    FROM feature_cells WHERE split = 'train' GROUP BY feature
), deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: known[ceil(k * len(known) / 10)::BIGINT]) AS edges
    FROM sorted
), binned AS (
    SELECT *, if(value IS NULL, 10, len(list_filter(edges, lambda edge: edge < value))) AS bin
    FROM feature_cells JOIN deciles USING (feature)
), baseline AS (
    SELECT feature, b, greatest(avg((bin = b)::INTEGER), 0.0001::DOUBLE) AS before
    FROM binned, range(11) bins(b) WHERE split = 'train' GROUP BY feature, b
), monitored AS (
    SELECT feature, date_trunc('month', game_date)::DATE AS month_start, b, count(*) AS games,
        count(*) - count(value) AS missing, greatest(avg((bin = b)::INTEGER), 0.0001::DOUBLE) AS now
    FROM binned, range(11) bins(b)
    WHERE game_date > (SELECT max(game_date) FROM binned WHERE split = 'train') GROUP BY ALL
)
SELECT feature, month_start, games, missing, sum((now - before) * ln(now / before)) AS psi
FROM monitored JOIN baseline USING (feature, b) GROUP BY ALL
