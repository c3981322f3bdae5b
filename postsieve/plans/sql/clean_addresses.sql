SELECT site_id, mailbox || '@' || host AS address, min(signed_up_at) AS first_signed_up_at, count(*) AS signups
FROM (SELECT *, trim(split_part(folded, '@', 1), ' ') AS mailbox FROM screened_signups)
WHERE verdict = 'unlisted' AND mailbox <> ''
GROUP BY ALL
