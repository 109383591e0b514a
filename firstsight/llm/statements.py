"""Reference DuckDB SQL defining the expected results of the exact text queries, written for readability."""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_SPAN_REMOVAL_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS sequence
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE len(sequence) = 13 QUALIFY min(doc_id) OVER (PARTITION BY sequence) < doc_id
),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

LOWER_CASE_WORDS_SQL = r"""
SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
) AS words
FROM documents
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM ({LOWER_CASE_WORDS_SQL})
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""
