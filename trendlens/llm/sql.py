"""DuckDB queries for the corpus metrics that can be expressed in SQL."""

# Computes the counts and the ``base_failed`` flag of ``rule_verdicts``.
RULE_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
windows AS (
    SELECT doc_id, start, list(word) OVER five AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
repeated AS (
    SELECT doc_id, start FROM windows WHERE len(content) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
