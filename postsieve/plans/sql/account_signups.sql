-- The latest sign-up of each account, with the verdict on its first.
SELECT *, first_value(verdict) OVER (PARTITION BY site_id, account_id ORDER BY signed_up_at, signup_id) AS first_verdict
FROM screened_signups
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, account_id ORDER BY signed_up_at DESC, signup_id DESC) = 1
