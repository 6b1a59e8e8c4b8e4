WITH cells AS (
    SELECT game_url, team, is_test, pts, unnest([{{feature_names}}]) AS feature, unnest([{{features}}]) AS value
    FROM {{training_matrix}}
), scaled AS (
    SELECT game_url, team, is_test, pts, feature, (value - mean) / scale AS z
    FROM cells JOIN {{fit_scaler}} USING (feature)
)
SELECT game_url, team, is_test, {{features}}, pts
FROM scaled PIVOT (first(z) FOR feature IN ({{feature_names}}))
