"""Reference DuckDB SQL for the text queries, over the same tables. Suitable for small samples only."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _word_lists_sql(text_expr: str = "text") -> str:
    return f"SELECT doc_id, text, regexp_extract_all(coalesce({text_expr}, ''), {_WORD_PATTERN}) AS words FROM documents"


def _windows_sql(width: int) -> str:
    """Return SQL that selects every ``width``-word n-gram in ``word_lists`` as ``phrase`` and 1-based ``start``."""
    starts = f"range(1, len(words) - {width} + 2)"
    phrases = f"[array_to_string(words[i : i + {width - 1}], ' ') FOR i IN {starts}]"
    return f"SELECT doc_id, unnest({starts}) AS start, unnest({phrases}) AS phrase FROM word_lists"


def _ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


QUALITY_COUNTS = f"""
WITH word_lists AS ({_word_lists_sql()}),
windows AS ({_windows_sql(8)}),
recurring AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM recurring),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n_covered FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM word_lists
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE word_lists AS ({_word_lists_sql(_ascii_lower("text"))}),
shingles AS (
    SELECT doc_id, phrase FROM ({_windows_sql(5)})
    UNION
    SELECT doc_id, array_to_string(words, ' ') FROM word_lists WHERE len(words) BETWEEN 1 AND 4
),
sizes AS (SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n_common
    FROM shingles one JOIN shingles other ON one.phrase = other.phrase AND one.doc_id != other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n_common >= 75 * (one.n_shingles + other.n_shingles - n_common)
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH word_lists AS ({_word_lists_sql()}),
windows AS ({_windows_sql(20)}),
later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM later),
placed AS (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM word_lists),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM word_lists LEFT JOIN kept USING (doc_id)
"""
