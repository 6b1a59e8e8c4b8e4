SELECT site, game_date, game_seq, visitor, home, visitor || ' vs ' || home AS game,
    max(predicted_score) FILTER (side = 0 AND model = 'linear_regression') AS visitor_linear_regression,
    max(predicted_score) FILTER (side = 0 AND model = 'ridge_regression') AS visitor_ridge_regression,
    max(predicted_score) FILTER (side = 0 AND model = 'lasso_regression') AS visitor_lasso_regression,
    max(predicted_score) FILTER (side = 0 AND model = 'sgdregressor') AS visitor_sgdregressor,
    max(predicted_score) FILTER (side = 0 AND model = 'support_vector_regression') AS visitor_support_vector_regression,
    max(predicted_score) FILTER (side = 0 AND model = 'multi-layer_perceptron') AS visitor_multi_layer_perceptron,
    max(predicted_score) FILTER (side = 1 AND model = 'linear_regression') AS home_linear_regression,
    max(predicted_score) FILTER (side = 1 AND model = 'ridge_regression') AS home_ridge_regression,
    max(predicted_score) FILTER (side = 1 AND model = 'lasso_regression') AS home_lasso_regression,
    max(predicted_score) FILTER (side = 1 AND model = 'sgdregressor') AS home_sgdregressor,
    max(predicted_score) FILTER (side = 1 AND model = 'support_vector_regression') AS home_support_vector_regression,
    max(predicted_score) FILTER (side = 1 AND model = 'multi-layer_perceptron') AS home_multi_layer_perceptron
FROM {{score_matchups}}
GROUP BY site, game_date, game_seq, visitor, home
