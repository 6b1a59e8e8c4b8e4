SELECT path,
       count(outcome) AS loaded,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome <> 'inserted') AS failed,
       count(*) FILTER (outcome = 'known') AS known,
       count(*) FILTER (outcome = 'repeated') AS repeated,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       min(line_no) FILTER (outcome <> 'inserted') AS first_failed_line
FROM url_files LEFT JOIN {{load_url_ledger}} USING (path)
GROUP BY path
