"""DuckDB reference queries for the text jobs that can be expressed in SQL. They favour clear correctness over speed."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, {_LOWER} AS normal FROM documents)
WINDOW same AS (PARTITION BY normal)
"""

BENCHMARK_HITS_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
grams AS (
    SELECT CAST(item_id AS VARCHAR) AS item, least(len(words), 13) AS size,
        unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS gram
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS gram
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM grams)) AS size FROM texts)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM windows JOIN grams USING (gram))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
