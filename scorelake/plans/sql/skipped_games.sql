SELECT site, game_date, game_seq, visitor, home, side, team_name,
       if(complete IS NULL, 'no_stats', 'incomplete_stats') AS reason
FROM {{_sides}} LEFT JOIN {{serving_features}} USING (team_name)
WHERE complete IS NOT TRUE
