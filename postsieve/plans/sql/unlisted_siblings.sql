SELECT host, server, p.listed_hosts, coalesce(signups, 0) AS signups
FROM server_links JOIN server_profiles p USING (server) LEFT JOIN host_signups USING (host)
WHERE NOT catalogued AND p.listed_hosts >= 3 AND listed_share > 0.5
  AND host NOT IN (SELECT host FROM listed_hosts UNION SELECT host FROM strict_hosts)
QUALIFY row_number() OVER (PARTITION BY host ORDER BY p.listed_hosts DESC, server) = 1
