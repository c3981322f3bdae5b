SELECT signup_id, site_id, host, verdict FROM screened_signups
