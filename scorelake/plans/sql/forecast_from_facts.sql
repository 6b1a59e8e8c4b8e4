-- With three features, least squares can be solved by Cramer's rule.
WITH moments AS (
    SELECT avg(fga) AS m1, avg(efg_pct) AS m2, avg(ft) AS m3, avg(pts) AS my,
           var_pop(fga) AS a, covar_pop(fga, efg_pct) AS b, covar_pop(fga, ft) AS c,
           var_pop(efg_pct) AS d, covar_pop(efg_pct, ft) AS e, var_pop(ft) AS f,
           covar_pop(fga, pts) AS y1, covar_pop(efg_pct, pts) AS y2, covar_pop(ft, pts) AS y3
    FROM {{training_matrix}}
    WHERE NOT is_test AND game_date < DATE '2025-03-01'
), clubs AS (
    SELECT team_name, my + (
          (fga - m1) * (y1 * (d * f - e * e) + y2 * (c * e - b * f) + y3 * (b * e - c * d))
        + (efg_pct - m2) * (y1 * (c * e - b * f) + y2 * (a * f - c * c) + y3 * (b * c - a * e))
        + (ft - m3) * (y1 * (b * e - c * d) + y2 * (b * c - a * e) + y3 * (a * d - b * b))
        ) / (a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d)) AS predicted_score
    FROM {{team_season_averages}}, moments
    WHERE season = '2024-2025'
)
SELECT site, game_date, game_seq, visitor, home, side, team_name, 'linear_regression' AS model, predicted_score
FROM {{_sides}} JOIN clubs USING (team_name)
WHERE game_date >= DATE '2025-03-01' AND predicted_score IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY site, game_date, game_seq, visitor, home) = 2
