"""DuckDB SQL reference queries that the tests use to verify the output of selected corpus jobs."""

EXACT_DUPLICATES = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
), grouped AS (
    SELECT doc_id, text,
           first_value(doc_id) OVER (PARTITION BY text ORDER BY characters DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text) AS group_size
    FROM bare
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM grouped
"""

URL_VERDICTS = """
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_OVERLAPS = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size,
           unnest(range(1, len(words) - size + 2)) AS start,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda n: array_to_string(words[n : n + size - 1], ' '))) AS phrase
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item_id, unnest(range(d.start, d.start + d.size)) AS place
    FROM windows d JOIN windows i ON d.phrase = i.phrase
    WHERE i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (id)
WHERE NOT is_item
"""
