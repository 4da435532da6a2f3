"""Test queries against hand-calculated results for a small synthetic university dataset."""

import pyarrow.parquet as pq
import pytest

from marklake.schemas import INPUT_SCHEMAS
from tests.rows import (
    NAN,
    make_arrow_table,
    day,
    collect_sorted,
    marks,
    notification,
    make_request,
    score,
    make_sheet_row,
    make_exam_record,
    student,
    make_submission,
)

INVALID_FIELDS = {
    "name": " vela-lo mcTOV II",
    **marks(NAN, None, 7, 21, -1),
    "labs_attended": -2,
}
MISSING_DEMOGRAPHICS = {
    "age": None,
    "gender": None,
    "lectures_attended": 1,
    "labs_attended": 1,
}
LOW_ATTENDANCE = {"gender": "male", "lectures_attended": 8, "labs_attended": None}

INPUTS = {
    "submissions": [
        make_submission(1, 1, 0, "s1", final_marks=10),
        make_submission(2, 2, 0, "s1", final_marks=49.97, labs_attended=7),
        make_submission(3, 3, 0, "s1", **marks(2, 2, 2, 0, 4), **MISSING_DEMOGRAPHICS),
        make_submission(4, None, 0, "s1", **INVALID_FIELDS),
        make_submission(5, 1, 1, "s1"),
        make_submission(6, 1, 2, "s1", final_marks=10),
        make_submission(7, 4, 3, "s2", quiz1_marks=10.04),
    ],
    "csv_lines": [
        {
            "line_id": 1,
            "line": ' 007 ,Ila,20,F,"3,5", 7.5 ,absent,,99,2.5,4.0,-3,surplus',
        },
        {"line_id": 2, "line": " "},
        {"line_id": 3, "line": "S-17,Bo"},
    ],
    "scores": [
        score(1, 1),
        score(2, 2, **marks(10, 10, 10, 30, 39.99), **LOW_ATTENDANCE),
        score(3, 5, **marks(0, 0, 0, 0, 0), gender=""),
        score(4, 1, is_deleted=True, gender="x" * 11),
    ],
    "score_requests": [
        make_request(
            1,
            "create",
            **make_sheet_row(8, **marks(7.25, 7.35, 7.45, 30, 0), labs_attended=None),
        ),
        make_request(2, "create", **make_sheet_row(None, quiz1_marks=10.04)),
    ],
    "students": [
        student(1, "a@post.example"),
        student(2, "b@post.example"),
        student(5, "b@post.example", is_deleted=True),
        student(7),
    ],
    "student_requests": [
        make_request(1, "get", 1),
        make_request(2, "get", 5),
        make_request(3, "get", None),
    ],
    "notifications": [
        notification(1, "2", 4, event_type="at_risk_alert"),
        notification(2, "5", event_type="at_risk_alert", status="lost"),
    ],
    "subject_scores": [
        make_exam_record("S1", "Knots", 7.5, 8.0, 0.9),
        make_exam_record("S1", "Tides", 2, 2, exam_date="2024-02-30"),
        make_exam_record("S2", "Knots", 9, 9, major="Seas"),
        make_exam_record("S3", "Knots", NAN, 9),
    ],
}

# Maps each query name to the columns to compare, followed by the expected rows.
EXPECTED = {
    "validation_summary": (
        "*",
        ("s1/0.csv", 4, 3, 1, 75),
        ("s1/1.csv", 1, 1, 0, 100),
        ("s1/2.csv", 1, 1, 0, 100),
        ("s2/3.csv", 1, 0, 1, 0),
    ),
    "validation_error_profile": (
        "*",
        ("s1/0.csv", "invalid final_marks", 1),
        ("s1/0.csv", "invalid labs_attended", 1),
        ("s1/0.csv", "invalid quiz1_marks", 1),
        ("s1/0.csv", "invalid quiz2_marks", 1),
        ("s1/0.csv", "missing student_id", 1),
        ("s2/3.csv", "invalid quiz1_marks", 1),
    ),
    # A total of 84.97 is graded B in the preview but A in the silver layer.
    "grade_preview": (
        "*",
        *(("s1/0.csv", letter, 1) for letter in "BDF"),
        ("s1/1.csv", "B", 1),
        ("s1/2.csv", "D", 1),
    ),
    "null_profile": ("*", ("s1/0.csv", "age", 1), ("s1/0.csv", "gender", 1)),
    "clean_marks": (
        "student_id name quiz1_marks quiz2_marks final_marks labs_attended",
        (None, "Vela-lo Mctov Ii", 10, 0, 0, 0),
        *((1, "Ila Vorn", 7, 7, final, 5) for final in (10, 10, 35)),
        (2, "Ila Vorn", 7, 7, 49.97, 7),
        (3, "Ila Vorn", 2, 2, 4, 1),
        (4, "Ila Vorn", 10, 7, 35, 5),
    ),
    "csv_scan_lenient": (
        "*",
        (1, 7, 0, 7.5, 0, 0, 99, 2.5, 0, -3),
        (3, None, *[0] * 8),
    ),
    "load_history": (
        "*",
        (1, "20241229_000000", day(1), 1),
        (2, "20241228_000000", day(0), 3),
    ),
    "rows_per_semester": ("*", ("s1", 4, 1, 3)),
    "dedup_summary": ("*", ("s1", 6, 5, 1, 4, 1, 3), ("s2", 1, 0, 0, 0, 0, 0)),
    "gold_cohort_analytics": (
        "*",
        ("s1", None, "24+", 1, 1, 1, 1, None, 0.1, -2.1, 0, 100, 0, 2),
        ("s1", "Female", "20-21", 2, 7.75, 8.5, 7, 1.06, 0.8, 0.6, 50, 0, 100, 1),
    ),
    "gold_attendance_analytics": (
        "*",
        ("s1", "75-89%", 2, 7.75, 77.49, 21, 21, 42.49, 50, 0, 1, "Low Risk"),
        ("s1", "<50%", 1, 1, 10, 6, 0, 4, 0, 100, None, "High Risk"),
    ),
    "gold_refresh": ("*", ("A", 1, 8.5, 0.85), ("B", 1, 7, 0.75), ("F", 1, 1, 0.1)),
    "tier_distribution": ("*", ("Excellent", 1, 1), ("Fail", 1, 2), ("Good", 1, 3)),
    "top_cohorts": (
        "*",
        (1, "s1", "Female", "20-21", 7.75, 2, 0),
        (2, "s1", None, "24+", 1, 1, 100),
    ),
    "grading_scheme_comparison": (
        "*",
        ("A", "B", 1, 0, False),
        ("B", "B", 1, 0, True),
        ("F", "F", 1, 2, True),
    ),
    "store_reconciliation": (
        "*",
        (1, True, "s1", 1, 0, "match"),
        (2, True, "s1", 2, 5, "mismatch"),
        (3, False, "s1", None, None, "silver_only"),
        (5, False, None, 3, None, "score_only"),
        (7, True, None, None, None, "profile_only"),
    ),
    "subject_gpa": (
        "student_id gpa grade isnull(exam_date)",
        ("S1", 2, "F", True),
        ("S1", 7.065, "B", False),
        ("S2", 9, "A", False),
    ),
    "major_stats": ("*", ("Maps", 1, 4.53, 50, 50), ("Seas", 1, 9, 100, 0)),
    "subject_stats": (
        "*",
        ("Knots", 2, 8.03, 8.25, 8.5, 0, "Low Risk"),
        ("Tides", 1, 2, 2, 2, 100, "High Risk"),
    ),
    "student_risk_profile": ("*", ("S1", 4.53, 1, 0.95, "MEDIUM")),
    "semester_overview": (
        "*",
        ("2031-1", 2, 3, 6.02, 66.67, 33.33, 1, "Seas", "Tides"),
    ),
    "validate_score_input": (
        "*",
        (1, 8, True, "", 7.2, 7.3, 7.5, 30, 0, 10, 0),
        (2, None, False, "missing student_id; invalid quiz1_marks", *[None] * 7),
    ),
    "lookup_students": (
        "request_id found student_id email",
        (1, True, 1, "a@post.example"),
        (2, False, 5, None),
        (3, False, None, None),
    ),
    "constraint_audit": (
        "*",
        ("notifications", 2, "status", "domain"),
        ("score_requests", 2, "quiz1_marks", "range"),
        ("score_requests", 2, "student_id", "null"),
        ("scores", 4, "gender", "length"),
        ("students", 2, "email", "unique"),
        ("students", 5, "email", "unique"),
    ),
    # The totals are 70, 89.99 and 0; only class_summary excludes the zero from its mean.
    "class_summary": ("*", (3, 2, 1, 66.67, 33.33, 80, 1, 1, 0, 0, 1)),
    "class_overview": ("avg_total_score grade_distribution", (53.33, "A=1,B=1,F=1")),
    "score_bands": (
        "sort_order pct",
        *(
            (sort_order, 33.3 if sort_order in (2, 3, 8) else 0)
            for sort_order in range(1, 9)
        ),
    ),
    "grade_distribution": ("*", *((letter, 1, 33.33) for letter in "ABF")),
    "gender_breakdown": (
        "*",
        ("Female", 1, 70, 1, 0, 100, 2),
        ("Unknown", 1, 0, 0, 1, 0, 3),
        ("male", 1, 89.99, 1, 0, 100, 1),
    ),
    "attendance_impact": ("*", ("75-89%", 2, 35, 50), ("<50%", 1, 89.99, 100)),
    "at_risk_students": (
        "student_id attendance_rate risk_level reason sort_order",
        (2, 0.444, "MEDIUM", "Low attendance", 2),
        (5, 0.833, "HIGH", "Low score", 1),
    ),
    "pass_fail_report": (
        "student_id quiz_score grade_point message",
        (1, 14, 3, "✅ PASSED with 70.0/100"),
        (2, 20, 4, "✅ PASSED with 89.99/100"),
        (5, 0, 0, "❌ FAILED with 0.0/100"),
    ),
    "advisor_worklist": (
        "*",
        (2, 2, 89.99, "MEDIUM", "b@post.example", "active", 1, 0, day(4), "unread"),
        (3, 5, 0, "HIGH", None, None, 0, 0, None, "not_alerted"),
    ),
}


@pytest.fixture(scope="module")
def results(start_queries, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("by_hand")
    for table in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, INPUTS.get(table, [])),
            input_dir / f"{table}.parquet",
        )
    return start_queries(spark, str(input_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(name, results):
    columns, *expected_rows = EXPECTED[name]
    assert collect_sorted(results[name].result(), *columns.split()) == expected_rows
