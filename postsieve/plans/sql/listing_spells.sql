SELECT host, (row_number() OVER (PARTITION BY host ORDER BY listed_from))::INTEGER AS spell,
       listed_from, after.released_at AS listed_until, releases
FROM (
    SELECT host, min(released_at) AS listed_from, max(release_no) AS last_no, count(*) AS releases
    FROM (SELECT *, release_no - rank() OVER (PARTITION BY host ORDER BY release_no) AS run FROM release_listings)
    GROUP BY host, run
)
LEFT JOIN release_calendar after ON after.release_no = last_no + 1
