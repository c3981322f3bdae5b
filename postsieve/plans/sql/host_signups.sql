SELECT host, verdict, count(*) AS signups, count(DISTINCT site_id) AS sites
FROM screened_signups WHERE host IS NOT NULL GROUP BY ALL
