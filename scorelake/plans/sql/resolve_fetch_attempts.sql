WITH pages AS (
    SELECT url, fetch_id, attempt FROM box_fetches WHERE status = 200 AND attempt <= 3
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) = 1
), urls AS (
    SELECT url, max(attempt) AS attempts, count(*) AS requests FROM box_fetches GROUP BY url
)
SELECT url,
       CASE WHEN fetch_id IS NOT NULL THEN 'ok' WHEN attempts >= 3 THEN 'failed' ELSE 'open' END AS outcome,
       fetch_id, attempt, requests
FROM urls LEFT JOIN pages USING (url)
