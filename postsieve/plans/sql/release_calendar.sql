SELECT released_at, row_number() OVER (ORDER BY released_at) AS release_no
FROM (SELECT DISTINCT released_at FROM published_lines)
