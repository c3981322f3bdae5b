SELECT site_id, count(*) AS accounts,
       count(*) FILTER (verdict IN ('grey', 'unlisted')) AS real_accounts,
       count(*) FILTER (verdict = 'throwaway') AS throwaway_accounts,
       count(*) FILTER (verdict = 'throwaway' AND first_verdict IN ('grey', 'unlisted')) AS switched,
       real_accounts / accounts AS real_share
FROM account_signups
GROUP BY site_id
