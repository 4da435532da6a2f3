"""Tests for the layered CSV load: corrections, replays, run modes, failures and restarts."""

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from marklake.plans.lake import Lake, audit_layers, merge_into_bronze, refresh_silver
from marklake.plans.layered_load import (
    LoadFailedError,
    load_rows,
    run_history,
    run_load,
)
from marklake.queries.layers import etl_run_modes
from marklake.sources.mark_sheets import read_sheets, split_lines
from marklake.sources.tables import Table
from tests.rows import (
    HEADER,
    make_arrow_table,
    day,
    make_df,
    collect_sorted,
    make_submission,
)

# Synthetic mark-sheet lines; the last is intentionally invalid.
FAILING_LINE = "1,Ila Vorn,20,Female,1,1,1,3,5,2.5,10,5"
CORRECTED_LINE = "1,Ila Vorn,20,Female,6,6,6,18,30,2.5,10,5"
OTHER_STUDENT_LINE = "2,Bo Vik,21,Male,9,9,9,27,45,3.5,12,6"
INVALID_LINE = ",  ,20,Female,10.1,1,1,3,5,2.5,10,5"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def write_csv_file(directory, file_name, *lines):
    path = directory / file_name
    path.write_text("\r\n".join([HEADER, *lines]), encoding="utf-8")
    return str(path)


def test_csv_fields_map_by_position_and_malformed_values_become_null(spark, tmp_path):
    # These synthetic lines are intentionally malformed.
    lines = [
        '007,"Vorn, ""Ila""",4.0, F ,"3,5",7d,1e1',
        "",
        "8",
        f"9,Bo,21{',x' * 2_000_000}",
    ]
    sheets_df = read_sheets(
        spark, write_csv_file(tmp_path, "odd.csv", *lines), "2024-1", day(0)
    )
    assert collect_sorted(sheets_df, *sheets_df.columns[:7]) == [
        (7, 'Vorn, "Ila"', None, " F ", None, None, 10.0),
        (8, None, None, None, None, None, None),
        (9, "Bo", 21, "x", None, None, None),
    ]


def test_replaying_old_file_does_not_overwrite_correction(lake, tmp_path):
    original_path = write_csv_file(
        tmp_path, "first.csv", FAILING_LINE, FAILING_LINE, INVALID_LINE
    )
    correction_path = write_csv_file(tmp_path, "appeal.csv", CORRECTED_LINE)
    run_load(lake, original_path, "2024-1", now=day(0))
    assert collect_sorted(lake.silver.read(), "student_id", "letter_grade") == [
        (1, "F")
    ]

    run_load(lake, correction_path, "2024-1", "bronze_only", now=day(1))
    run_load(lake, original_path, "2024-1", now=day(0))
    assert collect_sorted(lake.bronze.read(), "bronze_loaded_at") == [
        (day(0),),
        (day(0),),
        (day(1),),
    ]
    assert collect_sorted(lake.silver.read(), "student_id", "letter_grade") == [
        (1, "C")
    ]
    assert collect_sorted(lake.gold["student_summary"].read(), "overall_grade") == [
        ("C",)
    ]
    expected_errors = ["missing student_id", "missing name", "invalid quiz1_marks"]
    assert collect_sorted(lake.quarantine.read(), "errors") == [(expected_errors,)]


def test_split_lines_ignores_extra_fields(spark):
    line = '1,"Vorn, Ila",20,"F,""x"",",1,2,3,4,5,6,7,"8,"' + ',"a,b"' * 2_000_000
    parsed_df = split_lines(make_df(spark, "csv_lines", [{"line_id": 1, "line": line}]))
    assert collect_sorted(parsed_df, "name", "gender", "labs_attended") == [
        ("Vorn, Ila", 'F,"x",', "8,")
    ]


def test_no_data_loss_when_delivery_gains_files_or_is_replayed(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    delivery_dir = (
        landing_dir / "loaded_at=2025-01-01 00%3A00%3A00/semester=s/source_file=a"
    )
    delivery_dir.mkdir(parents=True)
    for file_name, lines, expected_counts in [
        ("1.csv", [FAILING_LINE, INVALID_LINE], (1, 1)),
        ("2.csv", [OTHER_STUDENT_LINE, INVALID_LINE, " ", "junk"], (2, 3)),
        ("2.csv", [OTHER_STUDENT_LINE, INVALID_LINE, " ", "junk"], (2, 3)),
    ]:
        write_csv_file(delivery_dir, file_name, *lines)
        run_load(lake, str(landing_dir), run_mode="ingest_only")
        assert (
            lake.staging.read().count(),
            lake.quarantine.read().count(),
        ) == expected_counts


def test_record_hash_formats_small_marks_without_scientific_notation(spark, lake):
    merge_into_bronze(
        lake, make_df(spark, "submissions", [make_submission(1, 7, quiz1_marks=0.0005)])
    )
    hash_input = b"7|Ila Vorn|20|Female|0.0005|7.0|7.0|21.0|35.0|2.5|10|5|2024-2"
    assert collect_sorted(lake.bronze.read(), "record_hash") == [
        (hashlib.md5(hash_input).hexdigest(),)
    ]


def test_correction_rewrites_two_partitions_without_shuffling_unchanged_rows(
    spark, lake, monkeypatch
):
    def load_and_list_files(*rows):
        merge_into_bronze(lake, make_df(spark, "submissions", list(rows)))
        refresh_silver(lake)
        return set(lake.silver.read().inputFiles())

    def record_plan(table, df, *args):
        if table == lake.silver:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(table, df, *args)

    files_before = load_and_list_files(
        *(make_submission(n, n, semester=f"s{n % 2}", final_marks=n) for n in range(51))
    )
    plans, original_write = [], Table._write
    monkeypatch.setattr(Table, "_write", record_plan)
    files_after = load_and_list_files(
        make_submission(99, 2, loaded=1, semester="s0", final_marks=50)
    )
    changed_partitions = {
        tuple(path.split("/")[-3:-1]) for path in files_before ^ files_after
    }
    assert changed_partitions == {
        ("semester=s0", "letter_grade=F"),
        ("semester=s0", "letter_grade=A"),
    }
    assert "Exchange" not in plans[0].partition("FileScan")[0]
    assert lake.silver.read().count() == 51


def test_stopped_run_is_logged_and_completes_on_restart(spark, lake):
    initial_batch = make_df(
        spark,
        "submissions",
        [make_submission(1, 1, 5), make_submission(2, 2, 5, "2024-1")],
    )
    next_batch = [
        make_submission(3, 1, 9, final_marks=50),
        make_submission(4, 1, 1, final_marks=0),
    ]
    next_batch = make_df(spark, "submissions", next_batch)
    load_rows(lake, initial_batch, run_id="first", now=day(5))
    with pytest.raises(LoadFailedError, match="stage silver"):
        load_rows(
            lake,
            next_batch,
            run_id="stopped",
            stop_before=lambda stage: stage == "silver",
        )
    assert collect_sorted(
        lake.gold["ml_features"].read(), "student_id", "grade_10"
    ) == [(1, 7), (2, 7)]

    reopened_lake = Lake(spark, lake.root)
    load_rows(reopened_lake, next_batch, run_id="then again", now=day(9))
    assert collect_sorted(reopened_lake.bronze.read(), "submission_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted(
        reopened_lake.silver.read(), "student_id", "grade_10", "silver_processed_at"
    ) == [
        (1, 8.5, day(9)),
        (2, 7, day(5)),
    ]
    run_log = collect_sorted(reopened_lake.run_log.read(), "run_id", "status", "stages")
    assert [status for _, status, _ in run_log] == ["SUCCESS", "FAILED", "SUCCESS"]
    assert [
        (s["stage"], s["status"], s["error"]) for s in json.loads(run_log[1][2])
    ] == [
        ("bronze", "SUCCESS", None),
        ("silver", "FAILED", "stopped on request"),
    ]


def test_missing_source_file_leaves_all_layers_unchanged(lake, tmp_path):
    with pytest.raises(LoadFailedError, match="stage ingest"):
        run_load(lake, str(tmp_path / "absent.csv"), "2024-1")
    assert set(collect_sorted(audit_layers(lake), "written", "row_count")) == {
        (False, 0)
    }
    assert collect_sorted(lake.run_log.read(), "status", "semester") == [
        ("FAILED", "2024-1")
    ]


def test_run_history_is_empty_for_new_lake(lake):
    assert run_history(lake).collect() == []


def test_each_run_mode_executes_expected_stages(spark, tmp_path):
    files = {
        "a.csv": [FAILING_LINE, FAILING_LINE, OTHER_STUDENT_LINE, INVALID_LINE],
        "b.csv": [CORRECTED_LINE],
        "blank.csv": [""],
    }
    runs = [
        ("a.csv", "2024-1", "silver_only", "FAILED", "", 0, 0, 0, 0),
        ("a.csv", "2024-1", "ingest_only", "SUCCESS", "ingest", 3, 0, 0, 0),
        ("a.csv", "2024-1", "bronze_only", "SUCCESS", "ingest,bronze", 3, 3, 0, 0),
        ("a.csv", "2024-1", "gold_only", "FAILED", "", 3, 3, 0, 0),
        ("lost.csv", "2024-1", "silver_only", "SUCCESS", "silver", 3, 3, 2, 0),
        ("lost.csv", "2024-1", "full", "FAILED", "", 3, 3, 2, 0),
        ("b.csv", "2024-1", "backfill", "SUCCESS", "", 3, 3, 2, 0),
        ("b.csv", "2024-2", "full", "SUCCESS", "ingest,bronze,silver,gold", 1, 4, 3, 3),
        ("blank.csv", "2024-2", "bronze_only", "SUCCESS", "ingest,bronze", 0, 4, 3, 3),
    ]
    lines = [
        (file_name, line) for file_name, content in files.items() for line in content
    ]
    inputs = {
        "csv_lines": [
            {
                "line_id": n,
                "source_file": file_name,
                "semester": "x",
                "loaded_at": day(0),
                "line": line,
            }
            for n, (file_name, line) in enumerate(lines)
        ],
        "run_requests": [
            dict(
                zip(("source_file", "semester", "run_mode"), run),
                run_id=n,
                requested_at=day(n),
            )
            for n, run in reversed(list(enumerate(runs)))
        ],
    }
    for table_name, rows in inputs.items():
        pq.write_table(
            make_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
        )
    run_log = collect_sorted(etl_run_modes(spark, str(tmp_path)), "*")
    assert [row[1:-1] for row in run_log] == [run[2:] for run in runs]
    assert all(row[-1] >= 0 for row in run_log)
