SELECT game_url, team, game_date, season,
       CAST('0x' || left(md5('42|' || game_url || '|' || team), 8) AS BIGINT) % 100 < 20 AS is_test,
       CAST(COLUMNS(* EXCLUDE (game_url, team, game_date, season)) AS DOUBLE)
FROM (SELECT game_url, team, game_date, season, {{features}}, pts FROM {{current_team_games}})
WHERE list_bool_and([isfinite(value) IS TRUE FOR value IN [{{features}}, pts]])
