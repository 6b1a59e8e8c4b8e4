WITH fetches AS (
    SELECT 'index_pages' AS log, url, status FROM index_pages
    UNION ALL SELECT 'schedule_pages', url, status FROM schedule_pages
    UNION ALL SELECT 'box_fetches', url, status FROM box_fetches
    UNION ALL SELECT 'season_pages', url, status FROM season_pages
)
SELECT log,
       nullif(regexp_extract(url, '(?s)^.*?://[^/?#]*'), '') AS site,
       CASE WHEN status = 200 THEN 'ok' WHEN status IN (403, 429) THEN 'throttled' ELSE 'failed' END AS outcome,
       count(*) AS requests,
       count(DISTINCT url) AS urls,
       count(*) FILTER (status IS NULL) AS network_errors
FROM fetches
GROUP BY ALL
