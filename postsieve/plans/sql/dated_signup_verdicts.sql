SELECT signup_id, site_id, signed_up_at, host, verdict, (SELECT max(released_at) FROM published_lines) AS released_at
FROM screened_signups
