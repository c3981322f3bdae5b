SELECT h.host,
       h.host IN (SELECT host FROM listed_hosts) AS listed,
       h.host IN (SELECT host FROM strict_hosts) AS in_strict,
       h.host IN (SELECT entry FROM release_entries WHERE file_name = 'domains_mx.txt') AS in_mx,
       coalesce((SELECT list(src ORDER BY src) FROM source_claims c WHERE c.host = h.host), []) AS sources,
       (SELECT min(released_at) FROM release_listings l WHERE l.host = h.host) AS first_listed_at
FROM (
    SELECT DISTINCT entry AS host FROM release_entries
    WHERE entry IS NOT NULL
      AND file_name IN ('domains.txt', 'domains_strict.txt', 'domains_mx.txt', 'domains_source_map.txt')
) h
