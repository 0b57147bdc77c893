-- uses: feature_cells, select_by_correlation
SELECT game_id, feature, value FROM feature_cells JOIN select_by_correlation USING (feature) WHERE kept
