SELECT host, suffix, registrable FROM suffix_splits SEMI JOIN host_signups USING (host)
