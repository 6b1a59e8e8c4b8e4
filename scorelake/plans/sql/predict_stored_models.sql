SELECT game_url, team, model, is_test, pts, {{_prediction}} AS predicted
FROM (SELECT *, {{_scaled}} AS z FROM {{training_matrix}}, {{load_model_bundle}})
