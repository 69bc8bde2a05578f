"""DuckDB SQL reference implementations of ``queries``, comparing words instead of hashes."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_SPLIT_CTE = f"""split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words
    FROM documents)"""
_WORD_POSITIONS_CTE = """placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)"""


def _ngrams_sql(size: int) -> str:
    """Build a subquery of ``size``-word n-grams, where ``place`` is the last word's position."""
    return f"""(
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS {size - 1} PRECEDING) AS gram
    FROM placed QUALIFY place >= {size})"""


QUALITY_MEASURES = f"""
WITH {_SPLIT_CTE}, {_WORD_POSITIONS_CTE},
repeated AS (FROM {_ngrams_sql(8)} QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(8) AS r(back) GROUP BY 1),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split),
copies AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM lines WHERE regexp_matches(line, {_WORD_PATTERN}) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(copies.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN copies USING (doc_id)"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN}) AS words
    FROM documents),
{_WORD_POSITIONS_CTE},
shingles AS (
    SELECT doc_id, gram FROM {_ngrams_sql(4)}
    UNION SELECT doc_id, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 3),
sizes AS (SELECT doc_id, count(gram) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (gram) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM split
    UNION SELECT doc_id, links.other FROM reach JOIN links ON links.one = reach.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL"""

REPEATED_PASSAGES = f"""
WITH {_SPLIT_CTE}, {_WORD_POSITIONS_CTE},
later AS (FROM {_ngrams_sql(13)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY gram)),
removed AS (SELECT DISTINCT doc_id, place - back AS place FROM later, range(13) AS r(back)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(kept.n, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

BACKOFF_SCORES = f"""
WITH {_SPLIT_CTE}, {_WORD_POSITIONS_CTE},
grams AS ({" UNION ALL ".join(f"SELECT {n} AS n, * FROM {_ngrams_sql(n)}" for n in (1, 2, 3))}),
elsewhere AS (
    SELECT *, count(*) OVER (PARTITION BY gram) - count(*) OVER (PARTITION BY gram, doc_id) AS c
    FROM grams),
counts AS (
    SELECT doc_id, place, max(c) FILTER (n = 1) AS c1, max(c) FILTER (n = 2) AS c2,
           max(c) FILTER (n = 3) AS c3
    FROM elsewhere GROUP BY ALL),
scored AS (
    SELECT doc_id, c1 = 0 AS is_unknown,
           least(place, 3) - CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 ELSE sign(c1) END AS steps,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
                WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text
                ELSE greatest(c1, 1)
                     / greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1)
           END AS share
    FROM counts WINDOW in_text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(share) AS n_words, coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (is_unknown) AS n_unknown,
       coalesce(sum(log10(share) + steps * log10(0.4::DOUBLE)), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""
