SELECT * FROM (
    SELECT regexp_replace(lower(name), '\.$', '') AS name, rdtype, looked_up_at, lookup_id, status,
           list_distinct(CASE WHEN status = 'ok' THEN coalesce(records, []) ELSE [] END) AS records
    FROM dns_lookups
)
QUALIFY row_number() OVER (PARTITION BY name, rdtype ORDER BY looked_up_at DESC, lookup_id DESC) = 1
