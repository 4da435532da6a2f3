"""Validation, profiling and cleaning of raw mark-sheet rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    trim,
    when,
)

from marklake.functions.conditions import (
    all_of,
    failed_rule_messages,
    is_true,
    in_range,
)
from marklake.functions.rounding import round_binary, round_decimal
from marklake.functions.scales import TEN_POINT_LETTERS
from marklake.functions.statistics import percentage
from marklake.functions.text import title_case
from marklake.operators.grading import quiz_sum
from marklake.operators.running import group_sum, last_before, ordered_groups
from marklake.schemas import ATTENDANCE_COLUMNS, SHEET_COLUMNS, SHEET_LIMITS


def sheet_rules() -> dict[str, Column]:
    """Return the conditions that a valid row must satisfy, keyed by error message."""
    return {
        "missing student_id": col("student_id").isNotNull(),
        "missing name": trim("name") != "",
        **{
            f"invalid {name}": in_range(name, limit)
            for name, limit in SHEET_LIMITS.items()
        },
        **{f"invalid {name}": col(name) >= 0 for name in ATTENDANCE_COLUMNS},
    }


def is_valid() -> Column:
    """Return a predicate that is true if a row passes every rule, and false or null otherwise."""
    return all_of(sheet_rules().values())


def valid_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows that pass validation, unchanged."""
    return sheets.filter(is_valid())


def invalid_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with an ``errors`` array."""
    rules = sheet_rules()
    return sheets.filter(~is_true(all_of(rules.values()))).withColumn(
        "errors", failed_rule_messages(rules)
    )


def validation_summary(sheets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count valid and invalid rows; the pass rate is 0 for empty input."""
    total_count = count("*")
    valid_count = count_if(is_valid())
    return sheets.groupBy(*by).agg(
        total_count.alias("total_rows"),
        valid_count.alias("valid_rows"),
        (total_count - valid_count).alias("invalid_rows"),
        coalesce(round_binary(percentage(valid_count, total_count), 2), lit(0.0)).alias(
            "pass_rate"
        ),
    )


def error_profile(rejected: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the failures per validation rule in the output of ``invalid_rows``."""
    errors = rejected.select(*by, explode("errors").alias("error"))
    return errors.groupBy(*by, "error").agg(count("*").alias("row_count"))


def null_profile(sheets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count nulls per sheet column in a single scan, omitting columns without nulls."""
    null_counts = [count_if(isnull(name)).alias(name) for name in SHEET_COLUMNS]
    return (
        sheets.groupBy(*by)
        .agg(*null_counts)
        .unpivot(list(by), list(SHEET_COLUMNS), "column_name", "null_count")
        .filter(col("null_count") > 0)
    )


def grade_preview(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count valid rows per provisional letter grade.

    Only the total is rounded, so 84.97 previews as B although its final grade, 8.5, is an A.
    """
    total = quiz_sum() + col("midterm_marks") / 30 * 20 + col("final_marks")
    return (
        valid.withColumn("preview", round_decimal(total, 2) / 10)
        .groupBy(*by, TEN_POINT_LETTERS.label(col("preview")).alias("letter_grade"))
        .agg(count("*").alias("row_count"))
    )


def normalise_text(sheets: DataFrame) -> DataFrame:
    """Trim ``name`` and ``gender`` and convert them to title case."""
    return sheets.withColumns(
        {name: title_case(col(name)) for name in ("name", "gender")}
    )


def clamp_numbers(sheets: DataFrame) -> DataFrame:
    """Clamp numeric columns to their valid ranges; null becomes 0 and NaN the upper bound."""
    zero = lit(0)
    clamped = {
        name: greatest(name, zero) for name in (*SHEET_LIMITS, *ATTENDANCE_COLUMNS)
    }
    for name, limit in SHEET_LIMITS.items():
        clamped[name] = least(clamped[name], lit(limit))
    return sheets.withColumns(clamped)


def quarantine_recovery(submissions: DataFrame) -> DataFrame:
    """Report whether each rejected row has a valid submission for the same student and semester.

    ``state`` is ``fixed`` (by a later load, at ``fixed_at``), ``covered`` (by the same or an
    earlier load), ``open`` (no valid submission) or ``no_key`` (null ``student_id``).
    """
    keys = ["student_id", "semester"]
    is_valid_row = col("valid")
    validated = submissions.select(
        "submission_id", *keys, "loaded_at", is_true(is_valid()).alias("valid")
    )
    # Sort by load time descending, with rejected rows first within a load. The last valid row
    # preceding a rejected row is then the earliest one from a strictly later load.
    newest_first = ordered_groups(
        validated, keys, [desc("loaded_at"), "valid", "submission_id"]
    )
    newest_first = newest_first.scan(
        fixed_at=last_before(when(is_valid_row, col("loaded_at"))),
        valid_rows=group_sum(is_valid_row.cast("int")),
    )
    state = (
        when(col("student_id").isNull(), "no_key")
        .when(col("fixed_at").isNotNull(), "fixed")
        .when(col("valid_rows") > 0, "covered")
        .otherwise("open")
    )
    rejected = newest_first.rows.filter(~is_valid_row)
    return rejected.select("submission_id", *keys, state.alias("state"), "fixed_at")
