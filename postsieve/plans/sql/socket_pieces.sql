WITH opening AS (
    SELECT * FROM (SELECT DISTINCT payload_id, seq, body FROM socket_frames)
    WHERE payload_id IN (SELECT payload_id FROM payloads JOIN feeds USING (feed_id) WHERE feed_type = 'ws')
    QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY seq) <= 3
), host_lines AS (
    SELECT payload_id, regexp_extract(string_agg(body, chr(10) ORDER BY seq), '(^|[\r\n])(D[^\r\n]*)', 2) AS line
    FROM opening GROUP BY payload_id HAVING count(body) = 3
)
SELECT payload_id, generate_subscripts(pieces, 1)::INTEGER AS pos, unnest(pieces) AS entry
FROM (SELECT payload_id, string_split(line[2:], ',') AS pieces FROM host_lines WHERE line <> '')
