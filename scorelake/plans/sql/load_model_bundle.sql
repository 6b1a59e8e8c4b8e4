WITH sound AS (
    SELECT * FROM model_store WHERE path IN (SELECT path FROM {{list_models}} WHERE usable)
    QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY path DESC) = 1
)
SELECT fitted.model, run_id, fitted.kind, scaler.mean, scaler.scale, fitted.layers, fitted.weights, fitted.intercept
FROM sound AS fitted JOIN sound AS scaler USING (run_id)
WHERE fitted.kind <> 'scaler' AND scaler.kind = 'scaler'
QUALIFY run_id = max(run_id) OVER ()
