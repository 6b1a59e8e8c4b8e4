count(*) AS n_rows,
avg(abs(predicted - pts)) AS mae,
avg((predicted - pts) ** 2) AS mse,
sqrt(mse) AS rmse,
if(min(pts) < max(pts), 1 - mse / var_pop(pts), CAST(mae = 0 AS DOUBLE)) AS r2
