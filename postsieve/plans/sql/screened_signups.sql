-- Each sign-up once, with its host and verdict.
SELECT *, CASE WHEN host IS NULL THEN 'malformed'
               WHEN host IN (SELECT host FROM listed_hosts) THEN 'throwaway'
               WHEN host IN (SELECT host FROM strict_hosts) THEN 'grey'
               ELSE 'unlisted' END AS verdict
FROM (
    SELECT DISTINCT *, lower(email) AS folded,
           nullif(trim(regexp_extract(folded, '(?s)@(.*)', 1), ' .,;@'), '') AS host
    FROM signups
)
