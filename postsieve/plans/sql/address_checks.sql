WITH public AS (
    SELECT name, count(*) AS addresses
    FROM (
        SELECT name, ip, TRY_CAST(string_split(ip, '.') AS INTEGER[]) AS o
        FROM (SELECT name, unnest(records) AS ip FROM current_lookups WHERE rdtype = 'A')
        WHERE regexp_full_match(ip, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}')
    )
    WHERE list_max(o) <= 255 AND NOT (
        o[1] IN (0, 10, 127) OR o[1] >= 224
        OR (o[1] = 172 AND o[2] BETWEEN 16 AND 31)
        OR o[1:2] IN ([169, 254], [192, 168], [198, 18], [198, 19])
        OR o[1:3] IN ([192, 0, 2], [198, 51, 100], [203, 0, 113])
        OR (o[1:3] = [192, 0, 0] AND o[4] NOT IN (9, 10))
    )
    GROUP BY name
)
SELECT name, len(records)::INTEGER AS addresses, (len(records) - coalesce(public.addresses, 0))::INTEGER AS non_public,
       len(records) > 0 AND non_public = 0 AS usable
FROM current_lookups LEFT JOIN public USING (name)
WHERE rdtype = 'A'
