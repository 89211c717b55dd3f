"""DuckDB SQL equivalents of the corpus jobs that can be expressed in SQL."""

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

WARC_ROUND_TRIP = """WITH
payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
marked AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM marked"""

NEAREST_EMBEDDINGS = """WITH
vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

NEAR_DUPLICATE_LINKS = rf"""WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n + 1:n + 5], ' ') FOR n IN range(greatest(len(words) - 4, 1))])
           AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE a.doc_id <> other AND 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reached(doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = node
)
SELECT doc_id, n_shingles, (SELECT min(node) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes"""

NEAR_DUPLICATE_COMPONENTS = (
    f"SELECT doc_id, n_shingles, component_id FROM ({NEAR_DUPLICATE_LINKS})"
)

REPEATED_LINE_REMOVAL = rf"""WITH
split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER}) AS key
    FROM lines
),
marked AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id"""

_BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BENCHMARK_WORDS = f"regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER}), '{_BENCHMARK_WORD}')"

BENCHMARK_CONTAMINATION = f"""WITH
items AS (SELECT item_id::VARCHAR AS item, {_BENCHMARK_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
docs AS (SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents),
windows AS (
    SELECT DISTINCT item, width,
           unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0
),
passages AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS word FROM passages JOIN windows USING (width, passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
