SELECT host, unnest(servers) AS server FROM mail_verdicts WHERE reason <> 'null_mx'
