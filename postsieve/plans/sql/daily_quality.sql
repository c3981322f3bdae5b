SELECT site_id, make_timestamp(epoch_us(signed_up_at))::DATE AS day, count(*) AS signups,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       count(*) FILTER (verdict = 'throwaway') AS throwaway,
       count(*) FILTER (verdict = 'grey') AS grey,
       count(*) FILTER (verdict = 'unlisted') AS unlisted,
       (grey + unlisted) / count(*) AS real_share,
       unlisted / count(*) AS strict_real_share,
       count(DISTINCT host) FILTER (verdict = 'throwaway') AS throwaway_hosts
FROM screened_signups
GROUP BY site_id, day
