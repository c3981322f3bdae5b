SELECT signup_id, s.host, in_force AS released_at, l.host IS NOT NULL AS listed_then,
       CASE WHEN l.host IS NULL THEN (
           SELECT min(released_at) FROM release_listings later
           WHERE later.host = s.host AND later.released_at > s.signed_up_at
       ) END AS caught_at
FROM (
    SELECT *, (SELECT max(released_at) FROM release_calendar WHERE released_at <= signed_up_at) AS in_force
    FROM screened_signups WHERE host IS NOT NULL
) s
LEFT JOIN release_listings l ON l.host = s.host AND l.released_at = in_force
