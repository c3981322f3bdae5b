-- The public suffix and the registrable domain of every sign-up host and every listed host.
WITH hosts AS (
    SELECT host, string_split(host, '.') AS labels
    FROM (SELECT host FROM host_signups UNION SELECT host FROM listed_hosts)
), matches AS (
    SELECT host, kind, start + CASE kind WHEN 'exception' THEN 1 WHEN 'wildcard' THEN -1 ELSE 0 END AS start
    FROM (SELECT *, generate_subscripts(labels, 1) AS start FROM hosts)
    JOIN typed_suffix_rules ON section = 'public' AND rule = array_to_string(labels[start:], '.')
), winners AS (
    SELECT host, coalesce(min(start) FILTER (kind = 'exception'), min(start)) AS start
    FROM matches WHERE start >= 1 GROUP BY host
)
SELECT host, array_to_string(labels[start:], '.') AS suffix,
       CASE WHEN start > 1 AND labels[start - 1] <> '' THEN array_to_string(labels[start - 1:], '.') END AS registrable
FROM hosts LEFT JOIN winners USING (host)
