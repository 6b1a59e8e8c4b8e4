SELECT site, game_date, game_seq, visitor, home, side, team_name, {{features}}
FROM {{_sides}} JOIN {{serving_features}} USING (team_name)
WHERE complete
QUALIFY count(*) OVER (PARTITION BY site, game_date, game_seq, visitor, home) = 2
