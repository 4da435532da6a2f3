"""Tests for the command-line interface, using synthetic student data."""

import pyarrow.parquet as pq
import pytest

from marklake.cli import main
from marklake.plans.lake import Lake
from marklake.queries.catalog import QUERIES
from tests.rows import (
    HEADER,
    make_arrow_table,
    make_event,
    collect_sorted,
    make_receipt,
    make_request,
)


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(QUERIES)
    assert all(line.endswith(".") for line in lines[1::2])


def test_query_accepts_parameters_and_writes_output(spark, tables, tmp_path):
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "query",
                "top_students",
                "count=3",
                "--tables",
                tables,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output_path), "rank") == [(1,), (2,), (3,)]


@pytest.mark.parametrize("parameter", ["count=many", "size=3"])
def test_query_rejects_invalid_parameter(parameter):
    with pytest.raises(SystemExit, match="the parameters are"):
        main(["query", "top_students", parameter, "--tables", "unused"])


@pytest.mark.usefixtures("spark")
def test_exit_code_reflects_load_status(tmp_path, capsys):
    source_path = tmp_path / "marks.csv"
    lake_path = str(tmp_path / "lake")
    load_args = [
        "load",
        lake_path,
        str(source_path),
        "--semester",
        "2024-1",
        "--mode",
        "ingest_only",
    ]
    assert main(load_args) == 1
    source_path.write_text(f"{HEADER}\n1,Ila Vorn,20,Female,7,7,7,21,35,2.5,10,5\n")
    assert main(load_args) == main(["audit", lake_path]) == 0
    assert "|staging|true|1|" in capsys.readouterr().out.replace(" ", "")


def test_watch_loads_each_delivery_once(spark, tmp_path):
    delivery_dir = (
        tmp_path / "landing/loaded_at=2025-01-01 00%3A00%3A00/semester=s/source_file=a"
    )
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "marks.csv").write_text(
        f"{HEADER}\n1,Ila Vorn,20,Female,7,7,7,21,35,2.5,10,5\n"
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    for _ in range(2):
        assert main(["watch", lake.root, str(tmp_path / "landing")]) == 0
    assert collect_sorted(lake.bronze.read(), "student_id", "bronze_batch_id") == [
        (1, "20250101_000000")
    ]


def test_alert_reaches_inbox_and_read_receipt_updates_worklist(spark, tmp_path, capsys):
    def write_parquet(table_name, *rows):
        pq.write_table(make_arrow_table(table_name, list(rows)), tmp_path / table_name)
        return str(tmp_path / table_name)

    def run_commands(*commands):
        assert [main(command) for command in commands] == [0] * len(commands)

    def get_follow_up_statuses():
        return collect_sorted(
            QUERIES["advisor_worklist"](spark, stores_path), "email", "follow_up"
        )

    stores_path = str(tmp_path / "stores")
    source_path = tmp_path / "marks.csv"
    source_path.write_text(
        f"{HEADER}\n1,Ila,20,F,7,7,7,21,35,2.5,10,5\n1,Twin,20,F,1,1,1,1,1,1,1,1\n"
    )
    name_patch_path = write_parquet(
        "student_requests", make_request(1, "patch", 1, name="Ila Vorn")
    )
    score_patch_path = write_parquet(
        "score_requests", make_request(1, "patch", 1, final_marks=4.5)
    )
    events_path = write_parquet(
        "notify_events", make_event(1, "at_risk", {"students": [{"student_id": "2"}]})
    )
    run_commands(
        ["seed", stores_path, str(source_path), "--domain", "uni.example"],
        ["apply", stores_path, "students", name_patch_path],
        ["apply", stores_path, "scores", score_patch_path],
    )
    assert get_follow_up_statuses() == [("student1@uni.example", "not_alerted")]

    inbox_path = str(tmp_path / "inbox")
    run_commands(
        *[["alert", stores_path, "--batch", "monday"]] * 2,
        ["dispatch", stores_path, events_path],
        [
            "query",
            "recipient_inbox",
            "recipient_id=1",
            "--tables",
            stores_path,
            "--output",
            inbox_path,
        ],
    )
    assert collect_sorted(
        spark.read.parquet(inbox_path), "inbox_order", "notification_id", "title"
    ) == [
        (1, 2, "⚠️ At-Risk Alert — Student 1"),
        (2, 1, "✅ Result: PASS — 70.0/100"),
    ]
    assert get_follow_up_statuses() == [("student1@uni.example", "unread")]

    run_commands(
        [
            "read",
            stores_path,
            write_parquet("read_receipts", make_receipt(1, "1", 2, 0)),
        ],
        ["publish", stores_path, f"{stores_path}/reports"],
        ["enquire", stores_path, "1"],
    )
    assert get_follow_up_statuses() == [("student1@uni.example", "read")]
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "name|IlaVorn" in stdout and "unread_count|1" in stdout
    report_df = spark.read.json(f"{stores_path}/reports/student_report")
    assert collect_sorted(report_df, "message") == [("❌ FAILED — 39.5/100",)]
