"""Lenient parsing of mark sheets to populate the profile and score stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnull, lit

from marklake.functions.conditions import all_of
from marklake.functions.text import parse_number, strip
from marklake.schemas import ATTENDANCE_COLUMNS, SHEET_LIMITS, SHEET_TYPES

EMAIL_DOMAIN = "campus.example"


def parse_cells(cells_df: DataFrame) -> DataFrame:
    """Trim and cast the string cells from ``split_lines``; unparseable numbers become null.

    ``gives_profile`` is true if the line has an id and a second cell, and its age and GPA are each
    either empty or parseable.
    """
    parsed = {
        name: (
            strip(col(name))
            if column_type == "string"
            else parse_number(col(name), column_type, padded=True)
        )
        for name, column_type in SHEET_TYPES.items()
    }
    optional_checks = [
        isnull(name) | parsed[name].isNotNull() for name in ("age", "previous_gpa")
    ]
    is_valid = all_of(
        [col("has_separator"), parsed["student_id"].isNotNull(), *optional_checks]
    )
    return cells_df.withColumns({**parsed, "gives_profile": is_valid}).drop(
        "has_separator"
    )


def lenient_marks(lines_df: DataFrame) -> DataFrame:
    """Select ids, marks and attendance from ``parse_cells``; null marks and counts become 0."""
    values = [
        coalesce(name, lit(0)).alias(name)
        for name in (*SHEET_LIMITS, *ATTENDANCE_COLUMNS)
    ]
    return lines_df.select("line_id", "student_id", *values)


def build_roster(lines_df: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Build a profile with a generated email for each valid line from ``parse_cells``."""
    return lines_df.filter("gives_profile").select(
        "line_id",
        "student_id",
        coalesce("name", lit("")).alias("name"),
        "age",
        "gender",
        "previous_gpa",
        concat(lit("student"), "student_id", lit(f"@{domain}")).alias("email"),
        lit("student").alias("role"),
    )
