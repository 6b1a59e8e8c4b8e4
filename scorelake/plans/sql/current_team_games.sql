SELECT *, count(*) OVER (PARTITION BY game_url, team) AS copies
FROM team_games
QUALIFY row_number() OVER (
    PARTITION BY game_url, team
    ORDER BY loaded_at DESC, {{facts_descending}}, side DESC NULLS LAST, team_name DESC NULLS LAST
) = 1
