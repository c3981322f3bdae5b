"""DuckDB reference queries for validating four of the reports. Input tables must have unique ids."""

EXACT_DEDUP_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY normal ORDER BY length(text) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       keep_id = doc_id AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, text, regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS normal
      FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 20 AS whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
starts AS (
    SELECT *, whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats FROM phrases
),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM starts)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id != last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""

COMMON_LINES_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS last_id
    FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
marked AS (SELECT *, coalesce(doc_id != last_id, false) AS gone FROM keyed LEFT JOIN common USING (key))
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked
GROUP BY doc_id
"""
