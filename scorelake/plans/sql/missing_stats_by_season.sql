WITH cells AS (
    SELECT season, unnest([{{stat_names}}]) AS stat, unnest([{{stats}}]) AS value FROM {{current_team_games}}
)
SELECT season, stat,
       count(*) AS n_rows,
       count(*) FILTER (isfinite(value) IS NOT TRUE) AS missing,
       missing = n_rows AS all_missing,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM cells
GROUP BY season, stat
