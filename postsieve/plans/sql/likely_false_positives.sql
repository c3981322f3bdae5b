SELECT host, src, min(service) AS service
FROM (SELECT host, min(src) AS src FROM source_claims GROUP BY host HAVING count(*) = 1)
JOIN listed_hosts USING (host)
JOIN (SELECT host, unnest(servers) AS server FROM mail_verdicts WHERE reason = 'mx_ok') USING (host)
LEFT JOIN (SELECT * FROM service_servers WHERE service_type IN ('free', 'paid')) USING (server)
GROUP BY host, src
HAVING bool_and(service IS NOT NULL)
