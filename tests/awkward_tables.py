"""Edge-case rows for every rule. All data is synthetic and deliberately corrupted for testing."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marklake.schemas import INPUT_SCHEMAS
from tests.rows import (
    HEADER,
    NAN,
    make_arrow_table,
    day,
    make_event,
    marks,
    notification,
    make_receipt,
    make_request,
    score,
    make_sheet_row,
    make_exam_record,
    student,
    make_submission,
)

# Generated IDs start here, above any ID in the source tables.
FIRST_ID = 10**12
MAX_INT32 = 2**31 - 1

_BOUNDARY_MARKS = [
    marks(10, 10, 10, 30, 50),
    marks(10, 10, 10, 29.8, 35.1),
    marks(10, 10, 10, 0, 25),
    marks(5, 5, 5, 15, 24.9),
    marks(4, 4, 4, 12, 19.995),
    marks(2.675, 0.125, 7.35, 2.675, 0.125),
    marks(1.23456, 7.25, 7.45, 12.34565, 44.444999),
    marks(0, 0, 0, 0, 0),
]

_SUBMISSIONS = [
    *(
        make_submission(0, 10 + n, age=None, gender="", **m)
        for n, m in enumerate(_BOUNDARY_MARKS)
    ),
    # Duplicated within one load, then corrected, then reverted.
    make_submission(0, 1, loaded=0),
    make_submission(0, 1, loaded=0),
    make_submission(0, 1, loaded=5, final_marks=5),
    make_submission(0, 1, loaded=6.000001),
    # Two distinct rows that produce the same hash input.
    make_submission(0, 2, loaded=0, name="Ila|20", age=None),
    make_submission(0, 2, loaded=5, name="Ila"),
    make_submission(0, 3, name=" vela-lo  mcTOV\tii é", gender="  ", age=-1),
    make_submission(
        0, 4, name="\t", gender=None, lectures_attended=MAX_INT32, labs_attended=9
    ),
    make_submission(0, None, name="  ", quiz1_marks=10.04),
    make_submission(0, 1, loaded=0, final_marks=NAN),
    make_submission(0, 1, loaded=6.000001, previous_gpa=None, labs_attended=-1),
    make_submission(0, 5, semester="nothing valid", midterm_marks=float("inf")),
    make_submission(0, 1, semester="2030", final_marks=1),
    make_submission(0, 1, semester="2030/summer = 100% *", final_marks=2),
]

_MARK_FIELDS = "7,7,7,21,35,2.5,10,5"
_CSV_LINES = [
    f'007,"Vorn, ""Ila""",+20,Female,{_MARK_FIELDS},surplus,cells',
    f"8,  padded\t,20,  ,{_MARK_FIELDS}",
    f"8,{'n' * 101},20,Female,{_MARK_FIELDS}",
    f"9,{'n' * 101},20,Female,{_MARK_FIELDS}",
    f'9,back\\slash,99999999999,"",{_MARK_FIELDS}',
    " 10 ,Ila, 20 ,Female, 7 ,7,7,21,35, 2.5 , 10 ,5",
    '11,Ila,20.0,Female,7d,0x1p2,"3,5",Infinity,NaN,NaN,4.0,1e1',
    "12,Ila,20,Female,.5,5.,7.25,2.1e1,35,2.5,10,5",
    "13,,, ",
    "14",
    "15,",
    f"#16,Ila,20,Female,{_MARK_FIELDS}",
    f"99999999999999999999,Ila,20,Female,{_MARK_FIELDS}",
    "   ",
    "",
    HEADER,
]

_NOTIFICATION_CONTENT = {
    "event_type": "notice",
    "title": "Hello 📌",
    "body": "Line one\nline two",
}
_SEND_PAYLOAD = {"recipient_id": "7", **_NOTIFICATION_CONTENT}
_RESULT_PAYLOAD = {
    "student_id": "7",
    "total_score": 73,
    "grade": "B",
    "pass_fail": "PASS",
}
_CALLS = [
    (
        "send",
        {
            **_SEND_PAYLOAD,
            "channel": None,
            "recipient_email": None,
            "unknown": [{"title": 1}],
        },
    ),
    (
        "send",
        {**_SEND_PAYLOAD, "recipient_id": "📌" * 20, "title": "", "channel": "email"},
    ),
    ("send", {**_SEND_PAYLOAD, "recipient_id": "x" * 21}),
    ("send", {**_SEND_PAYLOAD, "recipient_id": 7}),
    ("send", {**_SEND_PAYLOAD, "recipient_email": 7}),
    ("send", {**_SEND_PAYLOAD, "channel": "sms"}),
    ("send", {**_SEND_PAYLOAD, "channel": ["push"]}),
    ("send", {**_SEND_PAYLOAD, "body": {"text": "nested"}}),
    ("send", f" \n{json.dumps(_SEND_PAYLOAD)} "),
    ("send", json.dumps(_SEND_PAYLOAD) + " trailing"),
    ("send", json.dumps(_SEND_PAYLOAD) + ",1]"),
    ("send", json.dumps([_SEND_PAYLOAD])),
    ("send", str(_SEND_PAYLOAD)),
    ("send", "null"),
    ("send", ""),
    ("SEND", _SEND_PAYLOAD),
    ("bulk", {**_NOTIFICATION_CONTENT, "recipient_ids": ["7", "", "7"]}),
    ("bulk", {**_NOTIFICATION_CONTENT, "recipient_ids": []}),
    ("bulk", {**_NOTIFICATION_CONTENT, "recipient_ids": [], "title": "x" * 201}),
    ("bulk", {**_NOTIFICATION_CONTENT, "recipient_ids": ["7", 8]}),
    ("bulk", {**_NOTIFICATION_CONTENT, "recipient_ids": ["7", None]}),
    ("bulk", {**_NOTIFICATION_CONTENT, "recipient_ids": "7"}),
    ("score_posted", _RESULT_PAYLOAD),
    (
        "score_posted",
        {
            **_RESULT_PAYLOAD,
            "total_score": 0.0005,
            "student_email": "",
            "pass_fail": "pass",
        },
    ),
    (
        "score_posted",
        {
            **_RESULT_PAYLOAD,
            "total_score": -1.25e7,
            "student_email": "ila@post.example",
        },
    ),
    (
        "score_posted",
        {**_RESULT_PAYLOAD, "total_score": 0.1 + 0.2, "channel": "sms", "subject": 1},
    ),
    ("score_posted", {**_RESULT_PAYLOAD, "total_score": "73"}),
    ("score_posted", {**_RESULT_PAYLOAD, "total_score": True}),
    ("score_posted", {**_RESULT_PAYLOAD, "pass_fail": "x" * 190}),
    (
        "at_risk",
        {"students": [{"student_id": 7, "total_score": "low"}, {"student_id": "7"}]},
    ),
    (
        "at_risk",
        {"students": [{"student_id": 7.5, "total_score": 45, "risk_level": None}]},
    ),
    ("at_risk", {"students": [{"student_id": "7"}, None]}),
    ("at_risk", {"students": [{"student_id": "7"}, "8"]}),
    ("at_risk", {"students": [{"student_id": None}]}),
    ("at_risk", {"students": {"student_id": "7"}}),
    ("at_risk", {"students": []}),
]

_SCORE_REQUESTS = [
    make_request(0, "patch", 1, quiz1_marks=7.35),
    make_request(0, "patch", 1, quiz2_marks=1, final_marks=NAN),
    make_request(0, "patch", 1),
    make_request(0, "delete", 1),
    make_request(0, "get", 1),
    make_request(0, "patch", 1, final_marks=1),
    make_request(0, "delete", 1),
    make_request(0, "create", **make_sheet_row(1, gender="x" * 11)),
    make_request(
        0,
        "create",
        **make_sheet_row(1, quiz1_marks=7.25, quiz2_marks=7.45, labs_attended=None),
    ),
    make_request(0, "create", **make_sheet_row(1, name="x" * 101)),
    make_request(0, "patch", 1, lectures_attended=-3),
    make_request(0, "delete", 2),
    make_request(0, "create", **make_sheet_row(3, quiz1_marks=10.04)),
    make_request(0, "create", **make_sheet_row(3, name=None)),
    make_request(0, "create", **make_sheet_row(None)),
    make_request(0, "delete", None),
    make_request(0, "Create", **make_sheet_row(4)),
]

EDGE_CASE_ROWS = {
    "submissions": _SUBMISSIONS,
    "csv_lines": [
        {
            "source_file": name,
            "semester": "2025 = 1",
            "loaded_at": day(40.123456789),
            "line": line,
        }
        for name in ("odd [name] 100%/é*.csv", "same load.csv")
        for line in _CSV_LINES
    ],
    "students": [
        student(1, "shared@post.example", name="Bo Vik", gender="FEMALE"),
        student(2, "shared@post.example", is_deleted=True, name="n" * 101),
        student(3, " SHARED@post.example", is_deleted=None, role="r" * 21),
        student(4, ""),
    ],
    "student_requests": [
        make_request(0, "patch", 1, email="shared@post.example"),
        make_request(0, "create", 5, name="", email=""),
        make_request(
            0, "patch", 4, email="free@post.example", role="r" * 21, previous_gpa=NAN
        ),
        make_request(0, "create", 5, name="", email="", status="s" * 21),
        make_request(0, "delete", 3),
        make_request(0, "get", 3),
    ],
    "scores": [
        *(
            score(0, 10 + n, gender="", **values)
            for n, values in enumerate(_BOUNDARY_MARKS)
        ),
        score(0, 1, name='quote " and \\ and\nbreak', previous_gpa=NAN),
        score(0, 1, lectures_attended=None, labs_attended=-2),
        score(0, 1, is_deleted=True),
        score(
            0, 2, gender="Unknown", lectures_attended=MAX_INT32, labs_attended=MAX_INT32
        ),
        score(0, 2, name=""),
        score(0, 3, is_deleted=None),
    ],
    "score_requests": _SCORE_REQUESTS,
    "notifications": [
        notification(0, "desk", created=0),
        notification(0, "desk", created=1, is_read=None),
        notification(0, "desk", created=None),
        notification(0, "desk", created=2),
        notification(0, "desk", created=3),
        notification(
            0, "desk", created=3, channel="fax", status="lost", title="t" * 201
        ),
        notification(0, "17", event_type="at_risk_alert", created=None),
        notification(0, "017", event_type="at_risk_alert", is_read=True),
    ],
    "notify_events": [make_event(0, kind, payload) for kind, payload in _CALLS],
    "read_receipts": [
        make_receipt(0, "desk", FIRST_ID, received=-1),
        make_receipt(0, "desk", FIRST_ID, received=0.000001),
        make_receipt(0, "desk", FIRST_ID + 1, received=400),
        make_receipt(0, "Desk", FIRST_ID + 4, received=4),
        make_receipt(0, "desk", None, received=2),
        make_receipt(0, "nobody", None, received=2),
        {**make_receipt(0, "desk", None, received=9), "action": "read"},
    ],
    "subject_scores": [
        make_exam_record("S1", "Knots", 7.5, 8.0, 0.9),
        make_exam_record(
            "S1", "Knots", 7.5, 8.0, 0.9, major=None, exam_date="2024-02-30"
        ),
        make_exam_record(
            "S2", "Knots ", 0.5, 0.5, 0.001, major="maps", exam_date="2024-5-1"
        ),
        make_exam_record("S2", "Tides", 3.99951, 3.99949, exam_date="2024-05-01 "),
        make_exam_record(
            "S3", "Tides", 3.9995, 3.9995, semester="2031-2", major=None, exam_date=None
        ),
        make_exam_record("S3", "Knots", 9, 9, 0.49505, semester="2031-2", major=None),
        make_exam_record("S4", "Knots", NAN, 5),
        make_exam_record(None, "Knots", 5, 5),
    ],
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    """Copy each table from ``source_dir`` to ``output_dir`` with its edge-case rows appended."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = EDGE_CASE_ROWS.get(name, [])
        id_column = schema.split()[0]
        if id_column != "student_id":
            rows = [
                {**row, id_column: FIRST_ID + offset} for offset, row in enumerate(rows)
            ]
        edge_case_table = make_arrow_table(name, rows)
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
