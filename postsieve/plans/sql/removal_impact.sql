SELECT src, count(l.host) AS listed_hosts, count(l.host) FILTER (sources = 1) AS sole_hosts,
       coalesce(sum(signups) FILTER (l.host IS NOT NULL), 0)::BIGINT AS signups_caught,
       coalesce(sum(signups) FILTER (l.host IS NOT NULL AND sources = 1), 0)::BIGINT AS signups_lost
FROM source_claims
JOIN (SELECT host, count(*) AS sources FROM source_claims GROUP BY host) USING (host)
LEFT JOIN listed_hosts l USING (host)
LEFT JOIN host_signups USING (host)
GROUP BY src
