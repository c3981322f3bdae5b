SELECT feed_id, src, (row_number() OVER (ORDER BY feed_id))::INTEGER AS run_order,
       CASE WHEN regexp_full_match(feed_type, 'list|file|(white|grey)list(_file)?') THEN 'lines'
            WHEN feed_type IN ('json', 'html', 'sha1', 'ws', 'custom') THEN feed_type END AS parser,
       CASE WHEN parser IS NULL THEN NULL WHEN feed_type LIKE 'white%' THEN 'allow'
            WHEN feed_type LIKE 'grey%' THEN 'grey' WHEN feed_type = 'sha1' THEN 'hashes' ELSE 'hosts' END AS role,
       count(DISTINCT poll_id) AS polls, count(payload_id) AS payloads,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS bytes, max(fetched_at) AS last_fetched_at
FROM feeds LEFT JOIN (SELECT DISTINCT * FROM payloads) USING (feed_id)
GROUP BY feed_id, src, feed_type
