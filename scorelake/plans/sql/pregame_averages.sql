WITH placed AS (
    SELECT * FROM {{current_team_games}}
    WHERE game_date IS NOT NULL AND season IS NOT NULL AND team_name IS NOT NULL
), mornings AS (
    SELECT season, team_name, morning AS game_date, count(*) AS prior_games, {{_season_averages}}
    FROM (SELECT DISTINCT season, team_name, game_date AS morning FROM placed) JOIN placed USING (season, team_name)
    WHERE placed.game_date < morning
    GROUP BY season, team_name, morning
)
SELECT game_url, team, game_date, season, team_name, pts, coalesce(prior_games, 0) AS prior_games, {{averages}}
FROM (SELECT game_url, team, game_date, season, team_name, pts FROM placed)
LEFT JOIN mornings USING (season, team_name, game_date)
