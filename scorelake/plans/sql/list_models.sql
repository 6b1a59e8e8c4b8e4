SELECT path, run_id, model, kind, coalesce(
    features = [{{feature_names}}] AND CASE kind
        WHEN 'scaler' THEN model = 'feature_scaler' AND len(mean) = 27 AND len(scale) = 27
            AND list_bool_and([isfinite(x) IS TRUE FOR x IN mean || scale]) AND list_min(scale) > 0
        ELSE model <> 'feature_scaler' AND list_bool_and([isfinite(x) IS TRUE FOR x IN weights || [intercept]])
            AND (kind = 'linear' AND len(weights) = 27
                 OR kind = 'mlp' AND layers = [27, layers[2], 1] AND layers[2] >= 1
                    AND len(weights) = 29 * CAST(layers[2] AS BIGINT)) END,
    false) AS usable
FROM model_store
