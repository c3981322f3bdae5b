-- The stripped, non-blank lines of all releases.
SELECT * FROM (
    SELECT released_at, file_name, regexp_replace(line, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS line
    FROM published_lines
)
WHERE line <> ''
