SELECT report_id, domain, verdict,
       first_value(report_id) OVER (PARTITION BY domain ORDER BY opened_at, report_id) AS first_report_id
FROM report_verdicts JOIN (SELECT DISTINCT report_id, opened_at FROM reports) USING (report_id)
WHERE verdict <> 'skipped'
