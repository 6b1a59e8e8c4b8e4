(SELECT *, unnest([0, 1]) AS side, unnest([visitor, home]) AS team_name FROM (SELECT DISTINCT * FROM slate_games))
