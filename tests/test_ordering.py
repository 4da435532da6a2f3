"""Brute-force checks of scans over sliced groups, row numbering and connected components."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql.functions import coalesce, col, desc, lit

from marklake.operators import ordering, running
from marklake.operators.components import connected_components
from tests.comparing import assert_same_rows
from tests.rows import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id bigint, key string, place int, value int"


@pytest.fixture(scope="module")
def rows():
    """Generate rows skewed toward one hot key and the null key, with mostly null values."""
    rng = random.Random(7)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", None, f"key {rng.randrange(30)}"]),
            "place": rng.choice([None, 1, 1, rng.randrange(50)]),
            "value": rng.randrange(100) if rng.random() < 0.04 else None,
        }
        for row_id in range(400)
    ]


def newest_first(row):
    return row["place"] is None, -(row["place"] or 0), row["id"]


def group_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=newest_first):
        groups[row["key"]].append(row)
    return groups


def test_scans_propagate_state_across_slices_of_large_groups(spark, rows):
    groups = running.ordered_groups(
        make_df(spark, SCHEMA, rows), ["key"], [desc("place"), "id"]
    )
    assert groups.sliced.filter("key = 'hot'").select("_slice").distinct().count() > 2
    scanned = groups.scan(
        earlier=running.last_before(col("value")),
        smallest=running.min_before(col("value")),
        next_id=running.next_value(col("id")),
        size=running.group_size(),
    ).scan(so_far=running.sum_before(coalesce("earlier", lit(0))))

    expected = []
    for group in group_rows(rows).values():
        seen, running_sum = [], 0
        for row, next_row in zip(group, [*group[1:], {"id": None}]):
            prev_value, running_min = (seen[-1], min(seen)) if seen else (None, None)
            expected.append(
                (
                    row["id"],
                    prev_value,
                    running_min,
                    next_row["id"],
                    len(group),
                    running_sum,
                )
            )
            running_sum += prev_value or 0
            seen += [] if row["value"] is None else [row["value"]]
    assert_same_rows(scanned.rows.drop("key", "place", "value").collect(), expected)


def test_rows_are_numbered_without_gaps_across_slices(spark, rows):
    order_by = [desc("place"), "id"]
    numbered_df, row_count = ordering.number_rows(
        make_df(spark, SCHEMA, rows), order_by, "n"
    )
    sorted_ids = [row["id"] for row in sorted(rows, key=newest_first)]
    assert (collect_sorted(numbered_df, "n", "id"), row_count) == (
        list(enumerate(sorted_ids, 1)),
        len(rows),
    )


def test_number_rows_handles_empty_input(spark):
    numbered_df, row_count = ordering.number_rows(
        make_df(spark, SCHEMA, []), ["id"], "n"
    )
    assert (numbered_df.collect(), row_count) == ([], 0)


def test_median_of_sliced_groups(spark, rows):
    medians_df = running.exact_median(
        make_df(spark, SCHEMA, rows), ["key"], "id", "median"
    )
    expected = [
        (key, statistics.median(row["id"] for row in group))
        for key, group in group_rows(rows).items()
    ]
    assert_same_rows(medians_df.collect(), expected)


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    ring_nodes = random.Random(3).sample(range(2000, 2100), 100)
    chain = [(node, node + 1) for node in range(-5, 300)]
    star = [(1500, leaf) for leaf in range(1000, 1200)] * 2
    ring = list(zip(ring_nodes, ring_nodes[1:] + ring_nodes[:1]))
    edges = [{"a": a, "b": b} for a, b in [*chain, *star, *ring, (3000, 3000)]]
    labels_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components = [range(-5, 301), [*range(1000, 1200), 1500], range(2000, 2100), [3000]]
    assert collect_sorted(labels_df, "*") == [
        (node, nodes[0]) for nodes in components for node in nodes
    ]
