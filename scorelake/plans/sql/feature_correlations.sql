WITH games AS (
    SELECT [if(isfinite(value), value, NULL) FOR value IN [{{stats}}]] AS stats FROM {{current_team_games}}
), pairs AS (
    SELECT a, unnest(range(a + 1, 44)) AS b FROM range(1, 44) AS first_stats(a)
), measured AS (
    SELECT a, b, count(*) AS n_rows,
           if(min(stats[a]) < max(stats[a]) AND min(stats[b]) < max(stats[b]), corr(stats[a], stats[b]), NULL) AS r
    FROM pairs JOIN games ON stats[a] IS NOT NULL AND stats[b] IS NOT NULL
    GROUP BY a, b
)
SELECT [{{stat_names}}][a] AS stat_a, [{{stat_names}}][b] AS stat_b, coalesce(n_rows, 0) AS n_rows, r AS correlation
FROM pairs LEFT JOIN measured USING (a, b)
