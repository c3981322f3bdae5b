SELECT DISTINCT regexp_replace(word, '^(!|\*\.)', '') AS rule,
       CASE WHEN word LIKE '!%' THEN 'exception' WHEN word LIKE '*.%' THEN 'wildcard' ELSE 'normal' END AS kind,
       CASE WHEN line_no > (SELECT min(line_no) FROM suffix_rules WHERE line LIKE '%===BEGIN PRIVATE DOMAINS===%')
            THEN 'private' ELSE 'public' END AS section
FROM (SELECT line_no, regexp_extract(lower(line), '[^\t-\r\x{85}\p{Z}]+') AS word FROM suffix_rules)
WHERE word <> '' AND word NOT LIKE '//%'
