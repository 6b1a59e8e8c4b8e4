WITH files AS (
    SELECT path, list_filter(
        [regexp_replace(line, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')
         FOR line IN regexp_split_to_array(content, '\r\n|\r|\n')],
        lambda line: line <> '') AS urls
    FROM url_files
), lines AS (
    SELECT path, CAST(generate_subscripts(urls, 1) AS INTEGER) AS line_no, unnest(urls) AS game_url FROM files
)
SELECT path, line_no, game_url,
       CASE WHEN NOT regexp_full_match(game_url, 'https?://[^\s\x0B\x85\p{Z}]+') THEN 'invalid'
            WHEN game_url IN (SELECT game_url FROM game_urls) THEN 'known'
            WHEN row_number() OVER (PARTITION BY game_url ORDER BY path, line_no) > 1 THEN 'repeated'
            ELSE 'inserted' END AS outcome
FROM lines
