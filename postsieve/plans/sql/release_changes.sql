SELECT r.released_at,
       (SELECT count(*) FROM release_listings l WHERE l.release_no = r.release_no) AS hosts,
       (SELECT count(*) FROM listing_spells WHERE listed_from = r.released_at) AS added,
       (SELECT count(*) FROM listing_spells WHERE listed_until = r.released_at) AS removed,
       (SELECT count(*) FROM listing_spells WHERE listed_from = r.released_at AND spell > 1) AS returned
FROM release_calendar r
