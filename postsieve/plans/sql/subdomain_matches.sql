SELECT s.host, arg_max(l.host, length(l.host)) AS listed_parent, signups, sites
FROM host_signups s
JOIN suffix_splits USING (host)
JOIN listed_hosts l ON ends_with(s.host, '.' || l.host) AND length(l.host) >= length(registrable)
WHERE s.host NOT IN (SELECT host FROM listed_hosts)
GROUP BY ALL
