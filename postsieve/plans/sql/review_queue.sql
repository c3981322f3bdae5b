SELECT *, row_number() OVER (ORDER BY verdict = 'managed' DESC, reporters DESC, signups DESC, domain) AS rank
FROM (
    SELECT domain, v.verdict, count(DISTINCT report_id) AS reports, count(DISTINCT reporter_id) AS reporters,
           min(opened_at) AS first_opened_at, coalesce(min(s.signups), 0) AS signups
    FROM report_verdicts v JOIN reports USING (report_id) LEFT JOIN host_signups s ON host = domain
    WHERE v.verdict IN ('managed', 'external_only')
    GROUP BY ALL
)
