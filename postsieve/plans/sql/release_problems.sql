SELECT entry AS host, 'repeated' AS problem FROM release_entries WHERE file_name = 'domains.txt' AND copies > 1
UNION ALL
SELECT host, 'upper_case' FROM listed_hosts WHERE regexp_matches(host, '[A-Z]')
UNION ALL
SELECT host, 'not_in_strict' FROM listed_hosts ANTI JOIN strict_hosts USING (host)
UNION ALL
SELECT host, 'no_source' FROM listed_hosts ANTI JOIN source_claims USING (host)
UNION ALL
SELECT host, 'no_hash' FROM listed_hosts
WHERE NOT list_contains(string_split(host, '.'), '')
  AND sha1(host) NOT IN (SELECT entry FROM release_entries WHERE file_name = 'domains_sha1.txt')
UNION ALL
SELECT entry, 'mx_not_listed' FROM release_entries
WHERE file_name = 'domains_mx.txt' AND entry NOT IN (SELECT host FROM listed_hosts)
