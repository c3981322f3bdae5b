WITH paused AS (
    SELECT *, epoch_us(signed_up_at) - epoch_us(lag(signed_up_at) OVER (PARTITION BY client_ip ORDER BY signed_up_at))
              AS pause
    FROM screened_signups WHERE client_ip IS NOT NULL AND verdict = 'throwaway'
)
SELECT client_ip, min(signed_up_at) AS started_at, max(signed_up_at) AS ended_at, count(*) AS signups,
       count(DISTINCT host) AS hosts, count(DISTINCT site_id) AS sites
FROM (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY client_ip ORDER BY signed_up_at) AS burst
    FROM paused
)
GROUP BY client_ip, burst
HAVING count(*) >= 5
