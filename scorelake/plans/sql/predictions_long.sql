WITH labels AS (
    SELECT site, game_date, game_seq, visitor, home, team_name || '_score_' || model AS label,
           arg_max(predicted_score, side) AS predicted_score
    FROM {{score_matchups}}
    GROUP BY ALL
)
SELECT site, game_date, game_seq, visitor, home, side, label, team_name,
       substring(label, length(team_name || '_score_') + 1) AS model, predicted_score
FROM {{_sides}} JOIN labels USING (site, game_date, game_seq, visitor, home)
WHERE starts_with(label, team_name || '_score_')
