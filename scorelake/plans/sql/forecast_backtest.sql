WITH clubs AS (
    SELECT season, pts, {{features_from_averages}} FROM {{pregame_averages}}
    WINDOW game AS (PARTITION BY game_url)
    QUALIFY count(*) OVER game = 2 AND min(list_count([{{averages}}])) OVER game = 24
), forecasts AS (
    SELECT season, model, pts, {{_prediction}} AS predicted
    FROM (SELECT *, {{_scaled}} AS z FROM clubs, {{load_model_bundle}})
    WHERE pts IS NOT NULL
)
SELECT season, model, {{_metrics}} FROM forecasts GROUP BY season, model
