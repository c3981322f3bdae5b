-- Which release lists which host.
SELECT DISTINCT line AS host, released_at, release_no
FROM archive_lines JOIN release_calendar USING (released_at)
WHERE file_name = 'domains.txt'
