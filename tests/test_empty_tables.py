"""Tests that jobs still write their tables and reports keep their shape on empty input."""

import pyarrow.parquet as pq
import pytest

from marklake.schemas import INPUT_SCHEMAS
from tests.rows import make_arrow_table, collect_sorted

EMPTY_RESULT_QUERIES = [
    "etl_full_run",
    "grade_transitions",
    "class_overview",
    "student_store_replay",
    "notification_dispatch",
    "csv_drop_stream",
    "risk_change_stream",
    "dropout_prediction",
]
EXPECTED = {
    **{name: [] for name in EMPTY_RESULT_QUERIES},
    "grade_stats": [(0, None, None, None, None)],
    "at_risk_rate": [(0, 0, None)],
}


@pytest.fixture(scope="module")
def results(start_queries, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, []), input_dir / f"{table_name}.parquet"
        )
    return start_queries(spark, str(input_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_handles_empty_input(name, results):
    assert collect_sorted(results[name].result(), "*") == EXPECTED[name]
