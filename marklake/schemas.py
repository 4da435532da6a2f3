"""Schemas, value ranges and length limits for the input tables."""

from collections.abc import Mapping

# The twelve columns of a mark sheet, in file order.
SHEET_TYPES = {
    "student_id": "bigint",
    "name": "string",
    "age": "int",
    "gender": "string",
    "quiz1_marks": "double",
    "quiz2_marks": "double",
    "quiz3_marks": "double",
    "midterm_marks": "double",
    "final_marks": "double",
    "previous_gpa": "double",
    "lectures_attended": "int",
    "labs_attended": "int",
}
SHEET_COLUMNS = tuple(SHEET_TYPES)

# Maximum value of each mark and of the GPA; the minimum is zero.
MARK_LIMITS = {
    "quiz1_marks": 10,
    "quiz2_marks": 10,
    "quiz3_marks": 10,
    "midterm_marks": 30,
    "final_marks": 50,
}
SHEET_LIMITS = {**MARK_LIMITS, "previous_gpa": 4}
MARK_COLUMNS = tuple(MARK_LIMITS)
ATTENDANCE_COLUMNS = ("lectures_attended", "labs_attended")

# Maximum length, in characters, of the string columns in each store.
SCORE_LENGTHS = {"name": 100, "gender": 10}
PROFILE_LENGTHS = {"name": 100, "gender": 10, "email": 120, "role": 20, "status": 20}
NOTIFICATION_LENGTHS = {
    "recipient_id": 20,
    "recipient_email": 120,
    "event_type": 50,
    "title": 200,
    "error_msg": 500,
}

# Allowed values for stored notifications, and the channels that a caller may request.
STORED_CHANNELS = ("email", "push", "sms", "in_app")
NOTIFICATION_STATUSES = ("pending", "sent", "failed", "cancelled")
REQUEST_CHANNELS = ("email", "push", "in_app")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_SHEET_DDL = to_ddl(SHEET_TYPES)
_DELIVERY_DDL = "source_file string, semester string, loaded_at timestamp_ntz"
_PROFILE_DDL = (
    "student_id bigint, name string, age int, gender string, email string, "
    "previous_gpa double, role string, status string"
)
_AUDIT_DDL = "created_at timestamp_ntz, updated_at timestamp_ntz, is_deleted boolean"
_REQUEST_DDL = "request_id bigint, requested_at timestamp_ntz, op string"

INPUT_SCHEMAS = {
    "submissions": f"submission_id bigint, {_DELIVERY_DDL}, {_SHEET_DDL}",
    "csv_lines": f"line_id bigint, {_DELIVERY_DDL}, line string",
    "run_requests": (
        "run_id bigint, source_file string, semester string, run_mode string, "
        "requested_at timestamp_ntz"
    ),
    "students": f"{_PROFILE_DDL}, {_AUDIT_DDL}",
    "student_requests": f"{_REQUEST_DDL}, {_PROFILE_DDL}",
    "scores": f"score_id bigint, {_SHEET_DDL}, {_AUDIT_DDL}",
    "score_requests": f"{_REQUEST_DDL}, {_SHEET_DDL}",
    "notifications": (
        "notification_id bigint, recipient_id string, recipient_email string, channel string, "
        "event_type string, title string, body string, status string, error_msg string, "
        "sent_at timestamp_ntz, created_at timestamp_ntz, is_read boolean"
    ),
    "notify_events": "event_id bigint, kind string, occurred_at timestamp_ntz, payload string",
    "read_receipts": (
        "receipt_id bigint, recipient_id string, action string, notification_id bigint, "
        "received_at timestamp_ntz"
    ),
    "subject_scores": (
        "student_id string, full_name string, major string, year_of_study int, subject string, "
        "midterm_score double, final_score double, attendance_rate double, exam_date string, "
        "semester string"
    ),
}

# Each store has its input columns; notifications also reference their source event or score.
# Scores are stored with their derived columns as well.
STORE_SCHEMAS = {
    "students": INPUT_SCHEMAS["students"],
    "scores": f"{INPUT_SCHEMAS['scores']}, is_superseded boolean",
    "notifications": (
        f"{INPUT_SCHEMAS['notifications']}, event_id bigint, entry_no int, score_id bigint"
    ),
}
