WITH numbers AS (
    SELECT regexp_replace(team_name, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]*\*?[\s\x0B\x85\p{Z}]*$', '', 'g') AS club,
           row_id,
           TRY_CAST(regexp_extract(
               COLUMNS(* EXCLUDE (row_id, team_name)),
               '^[\s\x0B\x85\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))[\s\x0B\x85\p{Z}]*$', 1) AS DOUBLE)
    FROM team_average
)
SELECT club AS team_name, row_id, list_count([{{averages}}]) = 24 AS complete, {{features_from_averages}}
FROM numbers
WHERE club <> ''
QUALIFY row_number() OVER (PARTITION BY club ORDER BY row_id) = 1
