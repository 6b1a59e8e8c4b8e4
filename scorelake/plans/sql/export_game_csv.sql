SELECT * REPLACE (
    nullif(nullif(game_url, ''), 'N/A') AS game_url,
    nullif(nullif(season, ''), 'N/A') AS season,
    nullif(nullif(home_team, ''), 'N/A') AS home_team,
    nullif(nullif(away_team, ''), 'N/A') AS away_team,
    nullif(nullif(team, ''), 'N/A') AS team,
    {{finite_rates}})
FROM (SELECT {{facts}} FROM {{current_team_games}})
