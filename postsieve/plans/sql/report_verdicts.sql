WITH mapped AS (
    SELECT host, list(src ORDER BY src) AS sources,
           bool_or(src IN (SELECT src FROM feeds WHERE NOT is_external)) AS managed
    FROM (SELECT src, host, unnest(range(copies)) FROM source_claims) JOIN listed_hosts USING (host)
    GROUP BY host
)
SELECT report_id, domain, claimed_source,
       CASE WHEN domain = '' THEN 'skipped'
            WHEN domain NOT IN (SELECT host FROM listed_hosts) THEN 'not_listed'
            WHEN managed THEN 'managed' ELSE 'external_only' END AS verdict,
       coalesce(sources, []) AS sources
FROM report_fields LEFT JOIN mapped ON host = domain
