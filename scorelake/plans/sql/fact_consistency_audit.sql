WITH games AS (
    SELECT *, count(*) OVER (PARTITION BY game_url) AS teams FROM {{current_team_games}}
), checks AS (
    SELECT game_url, team, unnest([
        if(pts <> 2 * CAST(fg AS BIGINT) + coalesce(fg3, 0) + ft, 'points', NULL),
        if(trb <> CAST(orb AS BIGINT) + drb, 'rebounds', NULL),
        if(fg > fga OR fg3 > fg3a OR ft > fta, 'made_over_attempts', NULL),
        if(total_pts <> pts, 'total', NULL),
        if(CAST(q1_pts AS BIGINT) + q2_pts + q3_pts + q4_pts > pts, 'quarters', NULL),
        if(teams <> 2, 'team_count', NULL)]) AS rule, season
    FROM games
)
SELECT * FROM checks WHERE rule IS NOT NULL
