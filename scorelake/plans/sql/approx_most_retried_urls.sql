SELECT url, count(*) AS failures, CAST(sum(count(*)) OVER () AS BIGINT) AS all_failures
FROM box_fetches
WHERE status IS DISTINCT FROM 200
GROUP BY url
QUALIFY failures >= 0.02 * all_failures
