SELECT season, team_name, count(*) AS games, {{_season_averages}}
FROM {{current_team_games}}
WHERE game_date < DATE '2025-03-01' AND season IS NOT NULL AND team_name IS NOT NULL
GROUP BY season, team_name
