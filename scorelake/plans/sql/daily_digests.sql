SELECT site, game_date, CAST(count(*) AS INTEGER) AS games,
       'desk@example.com, editor@example.com' AS recipients,
       'Game Predictions - ' || game_date AS subject,
       'Game Predictions for ' || game_date || repeat(chr(10), 2)
           || string_agg(report || repeat(chr(10), 2), '' ORDER BY game_seq, visitor, home) AS body
FROM {{game_reports}}
GROUP BY site, game_date
