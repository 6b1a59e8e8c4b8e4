SELECT 'saved_models/' || string_split(path, '/')[-1] AS object_key,
       run_id, kind, features, mean, scale, layers, weights, intercept
FROM model_store
WHERE run_id IN (SELECT run_id FROM {{load_model_bundle}})
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY path DESC) = 1
