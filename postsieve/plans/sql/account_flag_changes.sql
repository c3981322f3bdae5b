SELECT site_id, account_id, host, CASE verdict WHEN 'throwaway' THEN 'block' ELSE 'unblock' END AS action
FROM account_signups
WHERE (verdict = 'throwaway') <> (host IN (
    SELECT host FROM release_listings WHERE release_no = (SELECT count(*) - 1 FROM release_calendar)
))
