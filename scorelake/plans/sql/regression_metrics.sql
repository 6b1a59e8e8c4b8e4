SELECT model, {{_metrics}} FROM {{predict_stored_models}} WHERE is_test GROUP BY model
