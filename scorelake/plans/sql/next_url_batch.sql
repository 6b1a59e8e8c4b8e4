WITH waiting AS (
    SELECT DISTINCT nullif(regexp_extract(game_url, '(?s)^.*?://[^/?#]*'), '') AS site, game_url
    FROM game_urls WHERE scraped_status = 0
)
SELECT site,
       CAST(row_number() OVER (PARTITION BY site ORDER BY game_url) AS INTEGER) AS position,
       game_url,
       count(*) OVER (PARTITION BY site) AS pending
FROM waiting
QUALIFY position <= 10
