SELECT site, game_date, game_seq, visitor, home, side, model, team_name, run_id, {{_prediction}} AS predicted_score
FROM (SELECT *, {{_scaled}} AS z FROM {{matchup_features}}, {{load_model_bundle}})
