SELECT site_id, coalesce(v.reason, 'not_looked_up') AS reason, count(*) AS signups, count(DISTINCT host) AS hosts,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM screened_signups LEFT JOIN mail_verdicts v USING (host)
WHERE verdict IN ('grey', 'unlisted')
GROUP BY site_id, v.reason
