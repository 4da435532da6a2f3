"""Tests for rounding, exact aggregates and text functions, using plain Python as the reference."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from marklake.functions import statistics, text
from marklake.functions.rounding import round_binary, round_decimal
from marklake.operators.grading import hundred_point_grades, with_ten_point_grades
from tests.rows import make_df, collect_sorted, marks, score


def round_half_up(value, places):
    return float(Decimal(str(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def evaluate(spark, data_type, values, *expressions):
    df = make_df(spark, f"x {data_type}", [{"x": value} for value in values])
    return [tuple(row) for row in df.select(*expressions).collect()]


@pytest.mark.parametrize("places", [1, 2, 3])
def test_binary_and_decimal_rounding_are_exact_at_and_near_ties(spark, places):
    rng = random.Random(places)
    steps = [*range(-300, 1000), *(rng.randrange(10**13) for _ in range(300))]
    ties = [(step / 2) / 10**places for step in steps]
    values = [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, tie, math.inf)
    ]
    values += [rng.uniform(-100, 100) for _ in range(500)]
    x = col("x")
    actual = evaluate(
        spark, "double", values, round_binary(x, places), round_decimal(x, places)
    )
    assert actual == [
        (round(value, places), round_half_up(value, places)) for value in values
    ]


def test_rounding_preserves_null_and_avoids_negative_zero(spark):
    x = col("x")
    actual = evaluate(
        spark, "double", [None, -0.001], round_binary(x, 2), round_decimal(x, 2)
    )
    assert str(actual) == "[(None, None), (0.0, 0.0)]"


def test_means_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    groups = {
        key: [rng.randrange(-500, 500) / 100 for _ in range(4)] for key in range(200)
    }
    groups[200] = [0.0049999, 0.0050001]
    groups[201] = [0.0049999, 0.005]
    rows = [
        {"key": key, "x": value} for key, values in groups.items() for value in values
    ]
    repartitioned_df = make_df(spark, "key int, x double", rows).repartition(7)
    means_df = repartitioned_df.groupBy("key").agg(
        statistics.mean_of_marks(col("x")).alias("marks"),
        statistics.mean_of_rounded(col("x")).alias("rounded"),
    )
    actual = collect_sorted(means_df, "key", "marks", "rounded")
    expected = [
        round_half_up(sum(Decimal(str(x)) for x in xs) / len(xs), 2)
        for xs in groups.values()
    ]
    assert [row[1] for row in actual] == expected
    assert [row[2] for row in actual[:200]] == expected[:200]


def test_stddev_and_correlation_handle_degenerate_groups(spark):
    groups = {
        "alone": [(1, 5)],
        "flat": [(0.9, 5), (0.9, 7)],
        "tie": [(1, 1)] * 3 + [(0, 1.25)],
    }
    rows = [
        {"key": key, "x": x, "y": y} for key, pairs in groups.items() for x, y in pairs
    ]
    grouped = make_df(spark, "key string, x double, y double", rows).groupBy("key")
    x, y = col("x"), col("y")
    stats_df = grouped.agg(statistics.grade_stddev(y), statistics.correlation(x, y))
    assert collect_sorted(stats_df, "*") == [
        ("alone", None, None),
        ("flat", 1.41, None),
        ("tie", 0.13, -1),
    ]


def test_format_double_uses_full_precision_decimal_notation(spark):
    values = [73.0, 78.48, 0.0, 0.0005, -12500000.0, 0.1 + 0.2]
    actual = evaluate(spark, "double", [*values, None], text.format_double(col("x")))
    assert actual == [*((repr(value),) for value in values), (None,)]


def test_title_case_splits_only_on_spaces_and_strip_trims_any_whitespace(spark):
    values = [" vela-lo mcTOV II", " đứa\tbé\t", "  ", None]
    x = col("x")
    assert evaluate(spark, "string", values, text.title_case(x), text.strip(x)) == [
        ("Vela-lo Mctov Ii", "vela-lo mcTOV II"),
        (" đứa\tbé\t", "đứa\tbé"),
        ("", ""),
        (None, None),
    ]


def test_grading_schemes_at_grade_boundaries(spark):
    cases = {
        (10, 10, 10, 30, 50): (100.0, 10.0, "A", 100.0, "A", "PASS"),
        (8.5, 8.5, 8.5, 25.5, 42.5): (85.0, 8.5, "A", 85.0, "A", "PASS"),
        (10, 10, 10, 29.8, 35.1): (84.97, 8.5, "A", 84.9, "B", "PASS"),
        (7, 7, 7, 21, 35): (70.0, 7.0, "B", 70.0, "B", "PASS"),
        (10, 10, 10, 0, 25): (55.0, 5.5, "C", 45.0, "F", "FAIL"),
        (5, 5, 5, 15, 25): (50.0, 5.0, "D", 50.0, "D", "PASS"),
        (5, 5, 5, 15, 24.9): (49.9, 4.99, "D", 49.9, "F", "FAIL"),
        (4, 4, 4, 12, 19.9): (39.9, 3.99, "F", 39.9, "F", "FAIL"),
        (0, 0, 0, 0, 0): (0.0, 0.0, "F", 0.0, "F", "FAIL"),
    }
    scores_df = make_df(
        spark,
        "scores",
        [score(n, n, **marks(*values)) for n, values in enumerate(cases)],
    )
    graded_df = hundred_point_grades(with_ten_point_grades(scores_df)).select(
        "total_score_100",
        "grade_10",
        "letter_grade",
        "total_score",
        "grade",
        "pass_fail",
    )
    assert [tuple(row) for row in graded_df.collect()] == list(cases.values())
