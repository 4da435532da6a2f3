"""Filtering and pagination for scores and profiles.

Empty filters are ignored. Patterns use case-insensitive SQL ``LIKE`` syntax: ``%`` matches any
sequence of characters and ``_`` matches a single character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, lit

from marklake.functions.conditions import is_not_deleted
from marklake.operators.ordering import number_rows

PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# Pages up to this row use a top-N query. Beyond it, top-N would overload a single task.
_MAX_TOP_N_ROWS = 100_000


def filter_scores(
    graded: DataFrame, pass_fail: str = "", grade: str = "", gender: str = ""
) -> DataFrame:
    """Filter graded scores by pass/fail result, letter grade and gender pattern (full match)."""
    for column, value in (("pass_fail", pass_fail), ("grade", grade)):
        if value:
            graded = graded.filter(col(column) == value.upper())
    return graded.filter(_matches("gender", gender)) if gender else graded


def search_students(students: DataFrame, gender: str = "", name: str = "") -> DataFrame:
    """Filter active profiles by gender and name substring patterns; ``male`` matches ``Female``."""
    filtered = students.filter(is_not_deleted())
    for column, pattern in (("gender", gender), ("name", name)):
        if pattern:
            filtered = filtered.filter(_matches(column, f"%{pattern}%"))
    return filtered


def get_page(
    df: DataFrame, sort_key: str, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page ordered by ``sort_key``, with ``total_matches`` counted before pagination."""
    _validate_pagination(page, page_size)
    if page * page_size > _MAX_TOP_N_ROWS:
        return (
            paginate(df, sort_key, page_size).filter(col("page") == page).drop("page")
        )
    page_rows = df.orderBy(sort_key).offset((page - 1) * page_size).limit(page_size)
    return page_rows.withColumn("total_matches", df.select(count("*")).scalar())


def paginate(df: DataFrame, sort_key: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add a ``page`` number, in ``sort_key`` order, and ``total_matches`` to every row."""
    _validate_pagination(1, page_size)
    numbered, total = number_rows(df, [sort_key], "place")
    return numbered.withColumns(
        {
            "page": ceil(col("place") / page_size),
            "total_matches": lit(total).cast("bigint"),
        }
    ).drop("place")


def _matches(column: str, pattern: str) -> Column:
    return col(column).ilike(pattern.replace("\\", "\\\\"))


def _validate_pagination(page: int, page_size: int) -> None:
    if page < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"pages count from 1 and hold 1 to {MAX_PAGE_SIZE} rows")
