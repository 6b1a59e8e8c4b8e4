WITH titled AS (
    SELECT *, 'Game: ' || visitor || ' vs ' || home AS heading,
           greatest(60 - length(heading), 0) AS gap,
           array_to_string([upper(run[1]) || lower(run[2:])
                            FOR run IN regexp_extract_all(replace(model, '_', ' '), '\pL+|\PL+')], '') AS title
    FROM {{score_matchups}}
)
SELECT site, game_date, game_seq, visitor, home, concat_ws(chr(10),
    repeat('=', 60),
    repeat(' ', gap // 2) || heading || repeat(' ', gap - gap // 2),
    repeat('=', 60),
    printf('%-25s %-25s %-15s', 'Team', 'Model', 'Predicted Score'),
    concat_ws(' ', repeat('-', 25), repeat('-', 25), repeat('-', 15)),
    string_agg(concat_ws(' ', team_name || repeat(' ', 25 - length(team_name)), title || repeat(' ', 25 - length(title)),
                         printf('%10.1f', predicted_score)), chr(10) ORDER BY side, model),
    repeat('=', 60)) AS report
FROM titled
GROUP BY site, game_date, game_seq, visitor, home, heading, gap
