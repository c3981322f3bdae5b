WITH by_host AS (
    SELECT host, min(service) AS service FROM service_hosts GROUP BY host
), by_mx AS (
    SELECT host, min(service) AS service
    FROM (SELECT host, unnest(servers) AS server FROM mail_verdicts) JOIN service_servers USING (server)
    GROUP BY host
)
SELECT host, signups,
       CASE WHEN by_host.service IS NOT NULL THEN 'host' WHEN by_mx.service IS NOT NULL THEN 'mx' ELSE 'none' END
       AS matched_by,
       s.service, s.service_type, s.signup_verification
FROM host_signups
LEFT JOIN by_host USING (host)
LEFT JOIN by_mx USING (host)
LEFT JOIN services s ON s.service = coalesce(by_host.service, by_mx.service)
