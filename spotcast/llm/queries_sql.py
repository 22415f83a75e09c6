"""DuckDB reference SQL for some of the corpus queries."""

WARC_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS original,
        payload_bytes >= 100 AND page_id > original AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to, NULL::VARCHAR AS gap_reason
FROM marked"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start : start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = d.doc_id) AS n_links
FROM documents d"""
