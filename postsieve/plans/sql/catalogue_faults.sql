WITH names AS (
    SELECT service, 'hosts' AS field, generate_subscripts(hosts, 1) AS pos, unnest(hosts) AS name FROM services
    UNION ALL
    SELECT service, 'mx_hosts', generate_subscripts(mx_hosts, 1), unnest(mx_hosts) FROM services
)
SELECT service,
       CASE WHEN name IS NULL THEN 'not_string'
            WHEN NOT regexp_full_match(name, '[A-Za-z0-9-]{1,255}(\.[A-Za-z0-9-]{2,64})+')
                 OR regexp_matches(split_part(name, '.', 1), '^-|-$') THEN 'bad_name'
            WHEN row_number() OVER (PARTITION BY field, name ORDER BY service, pos) > 1 THEN 'duplicate' END AS error,
       field, pos::INTEGER AS pos
FROM names
QUALIFY error IS NOT NULL
UNION ALL
SELECT service, 'unknown_type', NULL, NULL FROM services WHERE service_type NOT IN ('', 'free', 'paid', 'forwarding')
UNION ALL
SELECT service, 'unknown_verification', NULL, NULL FROM services
WHERE signup_verification NOT IN ('', 'none', 'email', 'mobile', 'payment', 'other')
