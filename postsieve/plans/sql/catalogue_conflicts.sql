SELECT service, host,
       CASE WHEN host IN (SELECT host FROM listed_hosts) THEN 'listed' ELSE 'grey_candidate' END AS finding,
       coalesce((SELECT list(src ORDER BY src) FROM source_claims c WHERE c.host = s.host), []) AS sources
FROM service_hosts s
WHERE host IN (SELECT host FROM listed_hosts)
   OR (signup_verification = 'none' AND host NOT IN (SELECT host FROM strict_hosts))
