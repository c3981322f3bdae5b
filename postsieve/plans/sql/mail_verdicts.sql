WITH routes AS (
    SELECT name AS host, status,
           list_sort(list_distinct([regexp_replace(lower(r), '\.$', '') FOR r IN records])) AS servers
    FROM current_lookups WHERE rdtype = 'MX'
), reachable AS (
    SELECT host FROM (SELECT host, unnest(servers) AS name FROM routes) JOIN address_checks USING (name) WHERE usable
)
SELECT *, reason IN ('mx_ok', 'own_address') AS valid FROM (
    SELECT host, servers,
           CASE WHEN status <> 'ok' THEN 'mx_error'
                WHEN list_has_any(servers, ['', 'localhost']) THEN 'null_mx'
                WHEN len(servers) = 0 AND host IN (SELECT name FROM address_checks WHERE usable) THEN 'own_address'
                WHEN len(servers) = 0 THEN 'no_address'
                WHEN host IN (SELECT host FROM reachable) THEN 'mx_ok'
                ELSE 'mx_unreachable' END AS reason
    FROM routes
)
