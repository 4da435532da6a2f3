"""Tests for the shuffle behaviour and correctness of loads with too many keys to broadcast."""

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marklake.operators import keyed
from marklake.operators.bronze import RECORD_KEY, with_version_hashes
from marklake.operators.keyed import BatchKeys
from marklake.operators.silver import (
    changed_versions,
    silver_changes,
    silver_from_sheets,
)
from marklake.operators.validation import valid_rows
from marklake.plans.lake import Lake, merge_into_bronze, refresh_silver
from marklake.plans.layered_load import LoadFailedError, load_rows
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table
from marklake.streaming.marks import stream_into_silver
from tests.rows import make_arrow_table, day, make_df, collect_sorted, make_submission


@pytest.fixture(autouse=True)
def small_broadcasts(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 20)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stream(lake, tmp_path):
    """Return a function that writes submissions to a new file and streams it into the lake."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_batch(rows):
        file_name = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table("submissions", rows), input_dir / file_name)
        stream_into_silver(
            lake, str(input_dir), str(tmp_path / "progress")
        ).awaitTermination()

    return ingest_batch


@pytest.fixture
def shuffles(monkeypatch):
    """Record the schema of every shuffle in each table write, keyed by table name."""
    shuffles_by_table = defaultdict(list)
    original_write = Table._write

    def record_shuffles(table, df, *args):
        shuffles_by_table[Path(table.path).name] += get_shuffle_columns(df)
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", record_shuffles)
    return shuffles_by_table


def get_shuffle_columns(df) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in the physical plan."""

    def iter_shuffle_schemas(node):
        if node.nodeName() == "Exchange":
            yield dict(re.findall(r"(\w+):(\w+)", node.schema().catalogString()))
        children = node.children()
        for index in range(children.size()):
            yield from iter_shuffle_schemas(children.apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        iter_shuffle_schemas(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def test_stream_shuffles_incoming_marks_once_and_no_stored_marks(
    lake, stream, shuffles
):
    stream([make_submission(n, n) for n in range(6_000)])
    stream(
        [make_submission(n, n, loaded=1, final_marks=50) for n in range(3_000, 9_000)]
    )
    grade_counts_df = lake.silver.read().groupBy("letter_grade").count()
    assert collect_sorted(grade_counts_df, "*") == [("A", 6_000), ("B", 3_000)]
    assert shuffles["silver"] == []
    assert [columns["record_hash"] for columns in shuffles["bronze"]] == ["binary"] * 2
    assert not any("business_key" in columns for columns in shuffles["bronze"])


def test_stream_reads_batch_once_and_releases_cache(spark, stream, meter, monkeypatch):
    rows_read, track_reads = meter()
    monkeypatch.setattr(
        "marklake.streaming.marks.valid_rows", lambda df: valid_rows(track_reads(df))
    )
    spark.catalog.clearCache()
    stream([make_submission(n, n) for n in range(50)])
    assert rows_read.value == 50
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_changed_versions_scans_silver_once_and_sorts_twice(spark, meter):
    initial_rows = [make_submission(n, n) for n in range(30)]
    new_rows = [
        make_submission(30, 7, loaded=1, final_marks=50),
        make_submission(31, 8, loaded=1),
    ]
    bronze_df = checkpoint(
        with_version_hashes(make_df(spark, "submissions", initial_rows + new_rows))
    )
    silver_df = checkpoint(
        silver_from_sheets(make_df(spark, "submissions", initial_rows))
    )
    keys_df = bronze_df.select(*RECORD_KEY).distinct()
    (bronze_rows_read, track_bronze_reads), (silver_rows_read, track_silver_reads) = (
        meter(),
        meter(),
    )
    changed_df = changed_versions(
        track_bronze_reads(bronze_df), keys_df, track_silver_reads(silver_df)
    )
    assert collect_sorted(changed_df, "submission_id") == [(30,)]
    assert (bronze_rows_read.value, silver_rows_read.value) == (2 * 32, 30)
    assert (
        changed_df._jdf.queryExecution().executedPlan().toString().count("- Sort ") == 2
    )


@pytest.mark.parametrize("broadcast_rows", [20, 0])
def test_stream_handles_nulls_duplicates_and_empty_batches(
    lake, stream, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", broadcast_rows)
    null_fields_row = make_submission(1, 1, loaded=2, age=None, gender=None)
    null_timestamp_row = {**make_submission(2, 2), "loaded_at": None}
    invalid_submissions = [make_submission(3, None), make_submission(4, 4, name=None)]
    stream([])
    stream(
        [
            null_fields_row,
            null_fields_row,
            null_timestamp_row,
            make_submission(5, 5, semester=None),
            *invalid_submissions,
        ]
    )
    stream(
        [
            null_fields_row,
            make_submission(6, 2, loaded=1),
            make_submission(7, 1, loaded=1, final_marks=50),
        ]
    )
    assert collect_sorted(lake.bronze.read(), "submission_id") == [
        (1,),
        (2,),
        (5,),
        (7,),
    ]
    assert collect_sorted(
        lake.silver.read(), "student_id", "letter_grade", "bronze_loaded_at"
    ) == [
        (1, "B", day(2)),
        (2, "B", None),
    ]


def test_restarted_load_shuffles_marks_once_per_attempt(spark, lake, shuffles):
    rows = [make_submission(n, n) for n in range(6_000)]
    rows += [make_submission(n, n, loaded=1, final_marks=50) for n in range(1_000)]
    submissions_df = make_df(spark, "submissions", rows)
    for stop_stage in ("silver", "gold"):
        with pytest.raises(
            LoadFailedError, match=f"stage {stop_stage}: stopped on request"
        ):
            load_rows(lake, submissions_df, stop_before=stop_stage.__eq__)
    grade_counts_df = lake.silver.read().groupBy("letter_grade").count()
    assert collect_sorted(grade_counts_df, "*") == [("A", 1_000), ("B", 5_000)]
    assert lake.bronze.read().count() == 7_000
    assert shuffles["silver"] == []
    assert [columns["record_hash"] for columns in shuffles["bronze"]] == ["binary"] * 2
    assert not any("business_key" in columns for columns in shuffles["bronze"])


def test_each_load_attempt_reads_input_once_and_releases_cache(spark, lake, meter):
    rows_read, track_reads = meter()
    submissions_df = track_reads(
        make_df(spark, "submissions", [make_submission(n, n) for n in range(50)])
    )
    spark.catalog.clearCache()
    for attempt in (1, 2):
        with pytest.raises(LoadFailedError, match="stage silver: stopped on request"):
            load_rows(lake, submissions_df, stop_before="silver".__eq__)
        assert rows_read.value == 50 * attempt
    assert lake.bronze.read().count() == 50
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_bronze_merge_handles_nulls_duplicates_and_empty_batches(spark, lake):
    null_fields_row = make_submission(1, 1, age=None, gender=None)
    null_timestamp_row = {**make_submission(2, 2), "loaded_at": None}
    invalid_submissions = [make_submission(3, None), make_submission(4, 4, name=None)]
    for rows in (
        [],
        [
            null_fields_row,
            null_fields_row,
            null_timestamp_row,
            make_submission(5, 5, semester=None),
            *invalid_submissions,
        ],
        [null_fields_row],
        [],
    ):
        merge_into_bronze(lake, valid_rows(make_df(spark, "submissions", rows)))
    bronze_rows = collect_sorted(lake.bronze.read(), "submission_id", "semester")
    assert bronze_rows == [(1, "2024-2"), (1, "2024-2"), (5, "")]


def test_silver_changes_shuffles_hashes_as_binary(spark):
    initial_rows = [make_submission(1, 1), make_submission(2, 2)]
    new_rows = [
        make_submission(3, 2, loaded=1, final_marks=50),
        make_submission(4, 3, loaded=1),
    ]
    before_df, after_df = (
        checkpoint(silver_from_sheets(make_df(spark, "submissions", rows)))
        for rows in (initial_rows, initial_rows + new_rows)
    )
    changes_df = silver_changes(before_df, after_df)
    current_schema, previous_schema = get_shuffle_columns(changes_df)
    assert (
        current_schema["record_hash"]
        == previous_schema["previous_record_hash"]
        == "binary"
    )
    assert collect_sorted(changes_df, "record_hash") == collect_sorted(
        after_df, "record_hash"
    )
    assert collect_sorted(
        changes_df, "student_id", "previous_letter_grade", "letter_grade", "change"
    ) == [
        (1, "B", "B", "unchanged"),
        (2, "B", "A", "updated"),
        (3, None, "B", "inserted"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_large_batch_updates_only_changed_records_for_its_keys(spark, lake, stream):
    def make_hot_key_rows(load_day, final_marks):
        return [make_submission(n, 999, load_day, final_marks=n) for n in final_marks]

    initial_rows = [
        make_submission(n, n, loaded=3) for n in range(40)
    ] + make_hot_key_rows(3, range(40))
    initial_rows += [make_submission(n, n, loaded=2, final_marks=50) for n in range(10)]
    merge_into_bronze(lake, make_df(spark, "submissions", initial_rows))
    refresh_silver(lake, day(3))
    merge_into_bronze(
        lake, make_df(spark, "submissions", [make_submission(1, 39, 5, final_marks=0)])
    )

    late_rows = [
        make_submission(n, n, loaded=1) for n in range(20)
    ] + make_hot_key_rows(1, range(5, 45))
    resent_rows = [
        make_submission(n, n, loaded=4) for n in range(20, 30)
    ] + make_hot_key_rows(3, [0] * 40)
    stream(late_rows + resent_rows)
    expected_df = silver_from_sheets(
        make_df(spark, "submissions", initial_rows + late_rows + resent_rows)
    )
    silver_df = lake.silver.read()
    assert collect_sorted(silver_df, *expected_df.columns) == collect_sorted(
        expected_df, "*"
    )
    timestamps = collect_sorted(silver_df, "student_id", "silver_processed_at")
    assert [
        student_id
        for student_id, processed_at in timestamps[:-1]
        if processed_at == day(3)
    ] == list(range(20, 40))


@pytest.mark.parametrize("broadcast_rows", [20, 0])
def test_large_upsert_replaces_only_matching_rows(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", broadcast_rows)
    table = Table(spark, str(tmp_path / "100% [draft]"), ("part",))
    partition_expr = "if(id < 9000, 'a/b=[c]{d}* +%41é', '') AS part"
    initial_df = spark.range(9_100).selectExpr(
        "nullif(id div 2, 0) AS key", partition_expr, "'old' AS state"
    )
    table.replace(initial_df)
    unaffected_files = {path for path in table.read().inputFiles() if "DEFAULT" in path}
    update_condition = "coalesce(key, 0) % 3 = 0 AND part != ''"
    updates_df = (
        initial_df.filter(update_condition)
        .selectExpr("key", "part", "'new' AS state")
        .distinct()
    )
    table.upsert(BatchKeys(updates_df, ["key"]), updates_df)
    expected_df = initial_df.filter(f"NOT ({update_condition})").union(updates_df)
    assert collect_sorted(table.read(), "*") == collect_sorted(expected_df, "*")
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
