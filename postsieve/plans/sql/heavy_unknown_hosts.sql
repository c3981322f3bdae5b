SELECT host, signups, (sum(signups) OVER ())::BIGINT AS total
FROM host_signups ANTI JOIN service_hosts USING (host)
WHERE verdict = 'unlisted'
QUALIFY signups * 500 >= total
