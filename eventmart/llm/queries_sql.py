"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

JUDGE_BY_RULES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8),
repeated AS (
    SELECT doc_id, place FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id),
lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id),
measured AS (
    SELECT doc_id, body, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM docs LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 100 * n_symbols <= 30 * n_words
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars
           AND 2 * n_dup_lines <= len(string_split(body, chr(10))) AS kept
FROM measured
"""

ARCHIVE_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS in_hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages),
digits AS (
    SELECT page_id, place,
           ('0x' || substr(in_hex, place // 4 * 5 + 1, 5))::BIGINT >> (15 - place % 4 * 5) AS bits
    FROM (SELECT page_id, in_hex, unnest(range(32)) AS place FROM hashed)),
digests AS (
    SELECT page_id,
           string_agg(substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', bits % 32 + 1, 1), ''
                      ORDER BY place) AS payload_digest
    FROM digits GROUP BY page_id)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM hashed JOIN digests USING (page_id)
"""

GROUP_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
      AND (list_min(embedding) < 0 OR list_max(embedding) > 0)),
links AS MATERIALIZED (
    SELECT this.vec_id, other.vec_id AS partner
    FROM usable AS this JOIN usable AS other ON len(this.vector) = len(other.vector)
    WHERE this.vec_id <> other.vec_id AND list_cosine_similarity(this.vector, other.vector) >= 0.9),
reached AS (
    SELECT vec_id, vec_id AS partner FROM embeddings
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON reached.partner = links.vec_id)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(partner) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""
