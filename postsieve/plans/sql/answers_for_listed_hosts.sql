WITH questions AS (
    SELECT regexp_replace(lower(host), '\.$', '') AS name FROM listed_hosts
), targets AS (
    SELECT unnest(CASE WHEN len(servers) = 0 THEN [host] ELSE servers END) AS name
    FROM mail_verdicts
    WHERE host IN (SELECT name FROM questions) AND reason NOT IN ('mx_error', 'null_mx')
)
SELECT DISTINCT lookup_id, c.name, c.rdtype, c.looked_up_at, c.status, dns_lookups.records
FROM current_lookups c JOIN dns_lookups USING (lookup_id)
WHERE (c.rdtype = 'MX' AND c.name IN (SELECT name FROM questions))
   OR (c.rdtype = 'A' AND c.name IN (SELECT name FROM targets))
