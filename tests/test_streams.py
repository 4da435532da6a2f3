"""Tests for streaming jobs with late or out-of-order data and failures between a batch's writes."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marklake.operators.inbox import apply_receipts
from marklake.plans.lake import Lake, merge_into_bronze, refresh_silver
from marklake.plans.notifications import Outbox, highest_id
from marklake.plans.stores import Store
from marklake.sources.tables import Table
from marklake.streaming.inboxes import stream_into_inboxes, stream_unread_counts
from marklake.streaming.marks import stream_into_bronze, stream_into_silver
from marklake.streaming.notifications import stream_event_counts, stream_notifications
from marklake.streaming.risk import stream_risk_changes
from tests.rows import (
    HEADER,
    make_arrow_table,
    day,
    make_event,
    make_df,
    collect_sorted,
    notification,
    make_receipt,
    make_request,
    score,
    make_sheet_row,
    make_submission,
)


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def arrive(tmp_path):
    """Return a helper that adds a Parquet file to a table's input directory and returns the dir."""

    def write_input_file(table_name, *rows):
        input_dir = tmp_path / table_name
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, list(rows)),
            input_dir / f"{uuid.uuid4()}.parquet",
        )
        return str(input_dir)

    return write_input_file


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a helper that runs a stream and injects a failure right after a write to a table."""
    original_write = Table._write

    def run_with_failure(table, start_query):
        def write_then_fail(self, *args):
            original_write(self, *args)
            if self.path == table.path:
                raise OSError("the cluster went away")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="away"
        ):
            patch.setattr(Table, "_write", write_then_fail)
            start_query().awaitTermination()

    return run_with_failure


def test_notifications_are_sent_exactly_once_despite_crash_and_late_duplicate(
    spark, tmp_path, progress, arrive, crash_after_write
):
    payload = {"students": [{"student_id": "7"}, {"student_id": "7"}]}
    valid_event = make_event(1, "at_risk", payload, occurred=9)
    invalid_event = make_event(2, "at_risk", None)
    input_dir = arrive("notify_events", valid_event, valid_event, invalid_event)
    outbox = Outbox(spark, str(tmp_path))

    def start_query():
        return stream_notifications(outbox, input_dir, progress)

    crash_after_write(outbox.sent, start_query)
    arrive(
        "notify_events",
        valid_event,
        invalid_event,
        make_event(3, "at_risk", payload, occurred=-400),
    )
    start_query().awaitTermination()
    assert collect_sorted(outbox.sent.read(), "event_id", "entry_no") == [
        (1, 0),
        (1, 1),
        (3, 0),
        (3, 1),
    ]
    assert collect_sorted(outbox.quarantine.read(), "event_id") == [(2,)]


def test_events_are_counted_exactly_once_after_crash(
    spark, tmp_path, progress, arrive, crash_after_write
):
    first_event = make_event(1, "ping", {}, occurred=9)
    input_dir = arrive("notify_events", first_event, first_event)
    counts = Table(spark, str(tmp_path / "counts"))

    def start_query():
        return stream_event_counts(counts, input_dir, progress)

    crash_after_write(counts, start_query)
    arrive(
        "notify_events",
        first_event,
        make_event(2, "ping", "[]", 9.04),
        make_event(3, "ping", {}, -400),
    )
    start_query().awaitTermination()
    assert collect_sorted(counts.read(), "*") == [
        (day(-400), "ping", 1, 0),
        (day(9), "ping", 2, 1),
    ]


@pytest.mark.parametrize("written", ["changes", "standing"])
def test_score_state_recovers_after_crash(
    spark, tmp_path, progress, arrive, crash_after_write, written
):
    scores_df = make_df(spark, "scores", [score(1, 7), score(2, 7)])
    changes, state = (
        Table(spark, str(tmp_path / name)) for name in ("changes", "standing")
    )
    first_batch = [
        make_request(1, "delete", 7),
        make_request(2, "create", **make_sheet_row(8, final_marks=10)),
    ]
    input_dir = arrive("score_requests", *first_batch)

    def start_query():
        return stream_risk_changes(scores_df, input_dir, changes, state, progress)

    crash_after_write(Table(spark, str(tmp_path / written)), start_query)
    patches = [
        make_request(3, "patch", 7, final_marks=0),
        make_request(4, "patch", 8, midterm_marks=15),
    ]
    arrive("score_requests", *patches)
    start_query().awaitTermination()
    assert collect_sorted(changes.read(), "*") == [
        (1, 7, "OK", "NONE", None),
        (2, 8, "NONE", "MEDIUM", 45),
        (4, 8, "MEDIUM", "HIGH", 39),
    ]


def test_late_row_restores_superseded_version(spark, tmp_path, progress, arrive):
    lake = Lake(spark, str(tmp_path / "lake"))
    input_dir = arrive(
        "submissions",
        make_submission(2, 7, loaded=2, final_marks=50),
        make_submission(3, 7, 3),
    )
    stream_into_silver(lake, input_dir, progress).awaitTermination()
    assert collect_sorted(lake.silver.read(), "letter_grade", "bronze_loaded_at") == [
        ("B", day(3))
    ]

    arrive("submissions", make_submission(1, 7, loaded=1))
    stream_into_silver(lake, input_dir, progress).awaitTermination()
    assert collect_sorted(lake.silver.read(), "letter_grade", "bronze_loaded_at") == [
        ("A", day(2))
    ]


@pytest.mark.parametrize("resent_by", ["stream", "batch"])
def test_resent_row_does_not_revert_correction_from_other_load_mode(
    spark, tmp_path, progress, arrive, resent_by
):
    def load(mode, *rows):
        if mode == "stream":
            stream_into_silver(
                lake, arrive("submissions", *rows), progress
            ).awaitTermination()
        else:
            merge_into_bronze(lake, make_df(spark, "submissions", list(rows)))
            refresh_silver(lake)

    lake = Lake(spark, str(tmp_path / "lake"))
    corrected_by = "batch" if resent_by == "stream" else "stream"
    load(
        corrected_by,
        make_submission(1, 7, 1, final_marks=10),
        make_submission(2, 7, 2, final_marks=50),
    )
    load(resent_by, make_submission(3, 7, 3, final_marks=10))
    assert collect_sorted(lake.silver.read(), "letter_grade") == [("A",)]


@pytest.mark.parametrize("written", ["counts_read_all", "counts", "counts_flags"])
def test_unread_counts_recover_after_crash(
    spark, tmp_path, progress, arrive, crash_after_write, written
):
    def start_query():
        return stream_unread_counts(counts, notifications_dir, receipts_dir, progress)

    counts = Table(spark, str(tmp_path / "counts"))
    notifications_dir = arrive(
        "notifications", *(notification(n, "a", n) for n in range(1, 5))
    )
    receipts_dir = arrive("read_receipts")
    start_query().awaitTermination()
    arrive(
        "read_receipts",
        make_receipt(1, "a", None, 2),
        make_receipt(2, "a", 2, 9),
        make_receipt(3, "a", 3, 9),
    )
    arrive(
        "notifications", notification(5, "a", 1), notification(6, "a", 9, is_read=None)
    )
    crash_after_write(Table(spark, str(tmp_path / written)), start_query)
    start_query().awaitTermination()
    assert collect_sorted(counts.read(), "*") == [("a", 6, 1)]


def test_inboxes_preserve_ids_and_read_flags_after_crash(
    spark, tmp_path, progress, arrive, crash_after_write
):
    def make_alert(event_id, occurred):
        return make_event(
            event_id, "at_risk", {"students": [{"student_id": "7"}]}, occurred
        )

    def start_query():
        return stream_into_inboxes(store, events_dir, receipts_dir, progress)

    initial_rows = [notification(1, "7", 9, is_read=None), notification(2, "7", 0)]
    store = Store(spark, str(tmp_path), "notifications")
    store.replace(make_df(spark, "notifications", initial_rows))
    events_dir = arrive("notify_events", make_alert(10, 8))
    receipts_dir = arrive("read_receipts", make_receipt(1, "7", None, 5))
    crash_after_write(store.table, start_query)
    arrive("notify_events", make_alert(10, 8), make_alert(11, 4))
    arrive("read_receipts", make_receipt(2, "7", 1, 0))
    start_query().awaitTermination()
    assert collect_sorted(
        store.read(), "notification_id", "event_id", "created_at", "is_read"
    ) == [
        (1, None, day(9), True),
        (2, None, day(0), True),
        (3, 10, day(8), False),
        (4, 11, day(4), True),
    ]


def test_receipts_are_matched_in_one_scan_and_new_ids_are_not_looked_up(
    spark, tmp_path, progress, arrive, configure, monkeypatch
):
    def capture_plan(name, func):
        def wrapper(df, *args):
            plans[name] = df._jdf.queryExecution().executedPlan().toString()
            return func(df, *args)

        return wrapper

    def capture_upsert_keys(table, batch_keys, *args):
        lookup_keys[table.path] = collect_sorted(batch_keys.keys, "*")
        original_upsert(table, batch_keys, *args)

    plans = {}
    lookup_keys = {}
    original_upsert = Table.upsert
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    monkeypatch.setattr(Table, "upsert", capture_upsert_keys)
    monkeypatch.setattr(
        "marklake.streaming.inboxes.highest_id", capture_plan("ids", highest_id)
    )
    apply_receipts_spy = capture_plan("matched", apply_receipts)
    monkeypatch.setattr("marklake.operators.inbox.apply_receipts", apply_receipts_spy)

    initial_rows = [notification(1, "a"), notification(2, "b"), notification(9, "c")]
    store = Store(
        spark,
        str(tmp_path),
        "notifications",
        make_df(spark, "notifications", initial_rows),
    )
    events_dir = arrive(
        "notify_events", make_event(1, "at_risk", {"students": [{"student_id": "7"}]})
    )
    receipts_dir = arrive(
        "read_receipts", make_receipt(1, "a", 1, 1), make_receipt(2, "b", None, 1)
    )
    stream_into_inboxes(
        store, events_dir, receipts_dir, progress, ids_above=5
    ).awaitTermination()
    read_flags = collect_sorted(store.read(), "notification_id", "is_read")
    assert read_flags == [(1, True), (2, True), (9, False), (10, False)]
    assert plans["matched"].count("FileScan") == 1
    assert "EqualTo(notification_id,1)" in plans["matched"]
    assert "EqualTo(recipient_id,b)" in plans["matched"]
    assert "GreaterThan(notification_id,5)" in plans["ids"]
    assert lookup_keys[store.table.path] == [(1,), (2,)]


@pytest.mark.parametrize("broadcast_rows", [20, 0])
def test_receipts_apply_to_stored_rows_with_nulls_and_duplicates(
    spark, tmp_path, progress, arrive, configure, monkeypatch, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("marklake.operators.keyed.BROADCAST_ROWS", broadcast_rows)
    expected = [
        (notification(None, "a"), True),
        (notification(1, "a"), True),
        (notification(1, "a"), True),
        (notification(2, "a", is_read=None), None),
        (notification(3, "a", is_read=None), True),
        (notification(4, "a", created=9), False),
        (notification(5, None, created=None), True),
        (notification(6, "b"), False),
    ]
    initial_df = make_df(spark, "notifications", [row for row, _ in expected])
    store = Store(spark, str(tmp_path), "notifications", initial_df)
    single_receipts = [make_receipt(n, "a", n, 1) for n in (1, 1, 3, 6)]
    receipts_dir = arrive(
        "read_receipts",
        *single_receipts,
        make_receipt(7, "a", None, 1),
        make_receipt(8, None, None, 1),
    )
    stream_into_inboxes(
        store, arrive("notify_events"), receipts_dir, progress
    ).awaitTermination()
    read_flags = collect_sorted(store.read(), "notification_id", "is_read")
    assert read_flags == [
        (row["notification_id"], is_read) for row, is_read in expected
    ]


@pytest.mark.parametrize("job", ["risk", "unread", "sending", "counting"])
def test_rows_read_by_small_batch_do_not_scale_with_history(
    spark, tmp_path, progress, arrive, monkeypatch, job
):
    def get_table(name):
        return Table(spark, str(tmp_path / name))

    def run_batch(ids):
        if job == "risk":
            scores_df = make_df(spark, "scores", [score(n, n) for n in range(20)])
            patches = (
                make_request(n, "patch", n % 20, final_marks=n % 50) for n in ids
            )
            input_dir = arrive("score_requests", *patches)
            output_tables = get_table("changes"), get_table("standing")
            query = stream_risk_changes(scores_df, input_dir, *output_tables, progress)
        elif job == "unread":
            notifications_dir = arrive(
                "notifications", *(notification(n, "desk") for n in ids if n < 20)
            )
            receipts = (make_receipt(n, "desk", n % 9 or None, -1) for n in ids)
            receipts_dir = arrive("read_receipts", *receipts)
            query = stream_unread_counts(
                get_table("counts"), notifications_dir, receipts_dir, progress
            )
        else:
            events = (make_event(n, "at_risk", {"students": []}, n % 5) for n in ids)
            input_dir = arrive("notify_events", *events)
            if job == "sending":
                query = stream_notifications(
                    Outbox(spark, str(tmp_path)), input_dir, progress
                )
            else:
                query = stream_event_counts(get_table("counts"), input_dir, progress)
        query.awaitTermination()

    def count_stored_rows_read(ids):
        def counting_read(*args):
            row_counts.append(original_read(*args).count())
            return original_read(*args)

        row_counts, original_read = [], Table.read
        with monkeypatch.context() as patch:
            patch.setattr(Table, "read", counting_read)
            run_batch(ids)
        return sum(row_counts)

    run_batch(range(200))
    baseline_count = count_stored_rows_read([9000, 9004])
    run_batch(range(200, 2000))
    assert count_stored_rows_read([18000, 18004]) <= 1.5 * baseline_count


def test_unread_counts_handle_receipts_arriving_before_notifications(
    spark, tmp_path, progress, arrive
):
    counts = Table(spark, str(tmp_path / "counts"))
    early_receipts = [
        make_receipt(1, "a", 1, 0),
        make_receipt(2, "a", None, 1),
        make_receipt(3, "stranger", 3, 0),
    ]
    input_dirs = arrive("notifications"), arrive("read_receipts", *early_receipts)
    stream_unread_counts(counts, *input_dirs, progress).awaitTermination()
    assert counts.read().collect() == []

    created_days = {1: 5, 2: 1, 3: 5, 4: None}
    arrive(
        "notifications",
        *(notification(n, "a", created) for n, created in created_days.items()),
    )
    stream_unread_counts(counts, *input_dirs, progress).awaitTermination()
    assert collect_sorted(counts.read(), "*") == [("a", 4, 1)]


def test_bronze_stream_ingests_load_split_across_micro_batches(
    spark, tmp_path, progress
):
    lake = Lake(spark, str(tmp_path / "lake"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = stream_into_bronze(
        lake, str(landing_dir), progress, every="100 milliseconds"
    )
    try:
        for load_date, name in [
            ("2025-01-01", "a"),
            ("2025-01-01", "b"),
            ("2025-01-02", "c"),
        ]:
            partition_dir = (
                landing_dir
                / f"loaded_at={load_date} 00%3A00%3A00/semester=2024/source_file={name}"
            )
            partition_dir.mkdir(parents=True)
            (tmp_path / name).write_text(
                f"{HEADER}\n1,Ila,20,F,7,7,7,21,35,2.5,10,5\nbad line\n"
            )
            (tmp_path / name).rename(partition_dir / "part.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(lake.bronze.read(), "source_file", "semester") == [
        ("a", "2024"),
        ("b", "2024"),
    ]
    assert collect_sorted(lake.quarantine.read(), "source_file") == [
        ("a",),
        ("b",),
        ("c",),
    ]
