WITH titles(place, title) AS (
    VALUES (1, 'Linear Regression'), (2, 'Ridge Regression'), (3, 'Lasso Regression'), (4, 'SGDRegressor'),
           (5, 'Support Vector Regression'), (6, 'Multi-Layer Perceptron')
)
SELECT 1 AS line_no,
       printf('%-30s%-40s%-10s%-15s%-15s', 'Model', 'Dataset', 'MAE', 'MSE', 'RMSE') || 'R² Score  ' AS line
UNION ALL SELECT 2, repeat('=', 120)
UNION ALL
SELECT CAST(2 + row_number() OVER (ORDER BY place NULLS LAST, model) AS INTEGER),
       printf('%-30s%-40s%-10.4f%-15.4f%-15.4f%-10.4f',
              coalesce(title, model), 'Feature-Reduced X/Y Split Dataset', mae, mse, rmse, r2)
FROM {{regression_metrics}} LEFT JOIN titles ON model = replace(lower(title), ' ', '_')
