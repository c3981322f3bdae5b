SELECT to_timestamp(floor(epoch(signed_up_at) / 3600) * 3600) AS hour_start, count(*) AS signups,
       count(*) FILTER (verdict = 'throwaway') AS throwaway,
       count(*) FILTER (verdict = 'grey') AS grey,
       count(*) FILTER (verdict = 'malformed') AS malformed,
       throwaway / count(*) AS throwaway_share
FROM screened_signups
GROUP BY hour_start
