SELECT DISTINCT service, service_type, signup_verification, lower(name) AS host
FROM (SELECT *, unnest(hosts) AS name FROM services) WHERE name IS NOT NULL
