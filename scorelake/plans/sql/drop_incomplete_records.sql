WITH checked AS (
    SELECT game_url, team, season, list_where(
        [{{feature_names}}, 'pts'],
        [isfinite(value) IS NOT TRUE FOR value IN [{{features}}, pts]]) AS missing_columns
    FROM {{current_team_games}}
)
SELECT game_url, team, season, len(missing_columns) = 0 AS kept, missing_columns FROM checked
