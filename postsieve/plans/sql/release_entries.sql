-- The distinct lines of the current release.
SELECT file_name, line,
       CASE WHEN file_name = 'domains_source_map.txt' AND contains(line, ':')
            THEN regexp_extract(line, '(?s)^(.*):', 1) END AS src,
       CASE WHEN file_name <> 'domains_source_map.txt' THEN line
            WHEN contains(line, ':') THEN regexp_extract(line, '[^:]*$') END AS entry,
       count(*) AS copies
FROM archive_lines
WHERE released_at = (SELECT max(released_at) FROM published_lines)
GROUP BY file_name, line
