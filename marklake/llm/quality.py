"""Quality rules that reject documents that are too short, repetitive or mostly boilerplate.

Lines are normalised and hashed with their host to compute a per-host document frequency. Frequent
lines are removed, and documents with too little remaining text are rejected. Counting shuffles only
hashes, with partial aggregation before the shuffle. Everything uses native DataFrame operations.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from marklake.llm.columns import (
    array_sum,
    let,
    null_to_empty,
    positions,
    build_struct,
    unique_column_name,
    with_struct_fields,
    with_lookup,
)
from marklake.operators.keyed import join_unique
from marklake.sources.scratch import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 8


class QualityThresholds(NamedTuple):
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than ``line_documents`` of a host's documents,
    regardless of the host's size. A document needs ``min_words`` both before and after removal,
    and must retain ``min_kept_percent`` of its words. At most ``max_repeat_percent`` of its words
    may fall within repeated n-grams.
    """

    line_documents: int = 3
    min_words: int = 20
    min_kept_percent: int = 50
    max_repeat_percent: int = 30


def apply_quality_rules(
    documents: DataFrame,
    host_column: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``text_signals`` and quality rule results to each document.

    ``base_failed`` flags texts that are too short or repetitive. ``clean_text`` is the text after
    removing ``n_removed_lines`` frequent lines containing ``n_removed_words`` words. ``kept`` is
    true if the document passes all rules.

    Line comparison ignores case, punctuation and whitespace, and treats all numbers as equal; lines
    with no letter or digit are never removed. Null text is treated as empty and rejected. Documents
    with a null host are grouped as one host. Rows with the same ``doc_id`` and ``text`` count as
    one document. No rows are dropped; existing columns with the output names are overwritten.
    """
    text = null_to_empty("text")
    host_hash = xxhash64(host_column)
    document_hash = xxhash64(host_hash, "doc_id", text)
    frequent_lines = _find_frequent_lines(
        documents.select(
            host_hash.alias("host"), document_hash.alias("document"), text.alias("text")
        ),
        thresholds,
    )
    # Compute the join key and signals first, so the text is shuffled only if the caller selects it.
    join_key = unique_column_name(documents, "document")
    with_signals = with_struct_fields(
        documents.withColumn(join_key, document_hash), text_signals(text)
    )

    def evaluate_rules(removed: Column) -> dict[str, Column]:
        n_words, zero = col("n_words"), lit(0)
        is_repetitive = (
            100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
        )
        base_failed = (n_words < thresholds.min_words) | is_repetitive
        n_remaining = n_words - coalesce(removed["words"], zero)
        too_few_remaining = (n_remaining < thresholds.min_words) | (
            100 * n_remaining < thresholds.min_kept_percent * n_words
        )
        line_numbers = removed["places"]
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & ~too_few_remaining,
            "n_removed_lines": coalesce(array_size(line_numbers), zero).cast("bigint"),
            "n_removed_words": n_words - n_remaining,
            "clean_text": when(line_numbers.isNull(), text).otherwise(
                _remove_lines(text, line_numbers)
            ),
        }

    return with_lookup(
        with_signals, col(join_key), frequent_lines, evaluate_rules
    ).drop(join_key)


def text_signals(text: Column) -> Column:
    """Return a struct of per-text quality signals. Words are split on ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by repeated 8-grams).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))

    def compute_signals(words: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return build_struct(
            **{name: value.cast("bigint") for name, value in fields.items()}
        )

    return let(regexp_extract_all(text, lit(_WORD), 0), compute_signals)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    starts = positions(size(words) - _WINDOW_WORDS + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _WINDOW_WORDS)

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(repeat_starts, index - 1), lit(_WINDOW_WORDS))

        return array_sum(transform(repeat_starts, count_new_words))

    ngrams = transform(
        starts,
        lambda start: build_struct(words=concat_ws(" ", get_ngram(start)), start=start),
    )
    # Most texts have no repeated n-grams, and checking hashes is cheaper than sorting.
    may_repeat = (
        let(
            transform(starts, lambda start: xxhash64(get_ngram(start))),
            _count_duplicates,
        )
        > 0
    )
    return when(
        may_repeat,
        let(let(sort_array(ngrams), find_repeat_starts), count_covered_words),
    ).otherwise(0)


def _find_frequent_lines(
    documents: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return one row per ``document`` that contains frequent lines.

    ``places`` holds their 1-based line numbers and ``words`` their total word count.
    """
    raw_line = col("raw")
    normalised = regexp_replace(
        regexp_replace(raw_line, r"[^\p{L}\p{N}]+", ""), r"\p{N}+", "0"
    )
    exploded = documents.select("host", "document", posexplode(split("text", "\n")))
    lines = with_struct_fields(
        exploded.toDF("host", "document", "at", "raw"), build_struct(normal=normalised)
    )
    occurrences = checkpoint(
        lines.filter(col("normal") != "")
        .groupBy("host", "document", xxhash64("host", lower("normal")).alias("line"))
        .agg(
            collect_set(col("at") + 1).alias("places"),
            avg(regexp_count(raw_line, lit(_WORD))).alias("mean_words"),
        )
    )
    frequent_lines = (
        occurrences.groupBy("line")
        .count()
        .filter(col("count") > thresholds.line_documents)
    )
    n_words = F.round(F.sum(col("mean_words") * size("places"))).cast("bigint")
    return (
        join_unique(occurrences, frequent_lines.select("line"), ["line"], "semi")
        .groupBy("document")
        .agg(flatten(collect_list("places")).alias("places"), n_words.alias("words"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the given 1-based line numbers."""

    def join_remaining(lines: Column) -> Column:
        remaining = array_except(positions(size(lines)), line_numbers)
        return array_join(
            transform(remaining, lambda line_number: get(lines, line_number - 1)), "\n"
        )

    return let(split(text, "\n"), join_remaining)
