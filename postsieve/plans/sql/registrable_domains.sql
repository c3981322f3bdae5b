SELECT registrable, suffix, count(*) AS hosts, count(*) FILTER (host <> registrable) AS subdomains,
       bool_or(host = registrable) AS apex_listed,
       max(len(string_split(host, '.')) - len(string_split(registrable, '.')))::INTEGER AS max_depth
FROM suffix_splits SEMI JOIN listed_hosts USING (host)
WHERE registrable IS NOT NULL
GROUP BY ALL
