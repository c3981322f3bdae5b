SELECT DISTINCT service, service_type, lower(name) AS server
FROM (SELECT *, unnest(mx_hosts) AS name FROM services) WHERE name IS NOT NULL
