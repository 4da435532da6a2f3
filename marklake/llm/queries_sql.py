"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _ngrams_sql(length: int, count: str) -> str:
    """Build SQL for the first ``count`` n-grams of size ``length`` in ``words``, as strings."""
    ngram = f"list_aggregate(words[place:place + {length - 1}], 'string_agg', ' ')"
    return f"list_transform(generate_series(1, {count}), lambda place: {ngram})"


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest({_ngrams_sql(5, "greatest(len(words) - 4, 1)")}) AS shingle
    FROM (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, {_WORDS.format("body")} AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, line, len({_WORDS.format("line")}) AS line_words,
        lower(regexp_replace(regexp_replace(line, '[^\pL\pN]+', '', 'g'), '\pN+', '0', 'g')) AS bare
    FROM texts, unnest(string_split(body, chr(10))) AS split(line)
), by_lines AS (
    SELECT doc_id,
        count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS repeats,
        count(*) FILTER (is_frequent) AS n_removed_lines,
        sum(if(is_frequent, line_words, 0))::BIGINT AS n_removed_words
    FROM (SELECT *, bare != '' AND count(DISTINCT doc_id) OVER (PARTITION BY source, bare) > 3
              AS is_frequent
          FROM lines)
    GROUP BY doc_id
), by_windows AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM (
        SELECT doc_id, place FROM (
            SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS place,
                unnest({_ngrams_sql(8, "len(words) - 7")}) AS run
            FROM texts)
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
    ), range(8) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, repeats AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(20, n_words / 2) AS kept,
    n_removed_lines, n_removed_words
FROM texts JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)"""
