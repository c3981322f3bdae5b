SELECT server, hosts, listed AS listed_hosts, listed / hosts AS listed_share,
       server IN (SELECT name FROM address_checks WHERE usable) AS usable,
       server IN (SELECT server FROM service_servers) AS catalogued
FROM (
    SELECT server, count(*) AS hosts, count(l.host) AS listed
    FROM server_links LEFT JOIN listed_hosts l USING (host) GROUP BY server
)
