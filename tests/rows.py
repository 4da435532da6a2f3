"""Factories for test input rows. All people, addresses and messages are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marklake.schemas import INPUT_SCHEMAS, MARK_COLUMNS, SHEET_COLUMNS

NAN = float("nan")
HEADER = ",".join(SHEET_COLUMNS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: float) -> datetime:
    return datetime(2024, 12, 28) + timedelta(days=offset)


def marks(*values: float) -> dict:
    return dict(zip(MARK_COLUMNS, values, strict=True))


def make_sheet_row(student_id, **overrides) -> dict:
    """Build a mark-sheet row that by default is valid and a B under both grading schemes."""
    row = {"student_id": student_id, "name": "Ila Vorn", "age": 20, "gender": "Female"}
    metrics = {"previous_gpa": 2.5, "lectures_attended": 10, "labs_attended": 5}
    return {**row, **marks(7, 7, 7, 21, 35), **metrics, **overrides}


def make_submission(
    submission_id, student_id, loaded=0, semester="2024-2", **overrides
) -> dict:
    source_metadata = {"source_file": f"{semester}/{loaded}.csv", "semester": semester}
    load_metadata = {"submission_id": submission_id, "loaded_at": day(loaded)}
    return {
        **source_metadata,
        **load_metadata,
        **make_sheet_row(student_id, **overrides),
    }


def score(score_id, student_id, is_deleted=False, **overrides) -> dict:
    return {
        "score_id": score_id,
        "is_deleted": is_deleted,
        **make_sheet_row(student_id, **overrides),
    }


def student(student_id, email=None, is_deleted=False, **overrides) -> dict:
    profile = {"name": "Ila Vorn", "role": "student", "status": "active", **overrides}
    return {
        "student_id": student_id,
        "email": email,
        "is_deleted": is_deleted,
        **profile,
    }


def make_request(request_id, op, student_id, **fields) -> dict:
    metadata = {"request_id": request_id, "requested_at": day(0), "op": op}
    return {**metadata, "student_id": student_id, **fields}


def make_event(event_id, kind, payload, occurred=0) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "event_id": event_id,
        "kind": kind,
        "occurred_at": day(occurred),
        "payload": text,
    }


def notification(notification_id, recipient_id, created=0, **overrides) -> dict:
    return {
        "notification_id": notification_id,
        "recipient_id": recipient_id,
        "channel": "push",
        "event_type": "reminder",
        "title": "Title",
        "body": "Body",
        "status": "sent",
        "created_at": None if created is None else day(created),
        "is_read": False,
        **overrides,
    }


def make_receipt(receipt_id, recipient_id, notification_id, received) -> dict:
    return {
        "receipt_id": receipt_id,
        "recipient_id": recipient_id,
        "action": "read_all" if notification_id is None else "read",
        "notification_id": notification_id,
        "received_at": day(received),
    }


def make_exam_record(
    student_id, subject, midterm, final, attendance=1.0, **overrides
) -> dict:
    dimensions = {
        "student_id": student_id,
        "subject": subject,
        "semester": "2031-1",
        "major": "Maps",
    }
    metrics = {
        "midterm_score": midterm,
        "final_score": final,
        "attendance_rate": attendance,
    }
    return {**dimensions, **metrics, "exam_date": "2024-05-01", **overrides}


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table for an input table name or a DDL schema; missing fields are null."""
    columns = [
        column.split() for column in INPUT_SCHEMAS.get(schema, schema).split(",")
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[dtype]) for n, dtype in columns])
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
