SELECT host, reason, valid, looked_up_at AS checked_at
FROM mail_verdicts JOIN current_lookups ON name = host AND rdtype = 'MX'
