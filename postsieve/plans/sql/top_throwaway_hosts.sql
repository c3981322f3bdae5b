SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, host))::INTEGER AS rank, host,
       count(*) AS signups, count(DISTINCT account_id) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM screened_signups
WHERE verdict = 'throwaway'
GROUP BY site_id, host
QUALIFY rank <= 5
