"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_ASCII = f"'{_CAPITALS}', '{_CAPITALS.lower()}'"

URL_VERDICTS = f"""
WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host) DESC, length(r.path) DESC) = 1
"""

ARCHIVED_PAGES = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           [substr('{_CAPITALS}234567', ('0b' || substr(bits, 5 * i + 1, 5))::INT + 1, 1) FOR i IN range(32)], ''
       ) AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER_ASCII}), '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_of_pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM overlaps_of_pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""
