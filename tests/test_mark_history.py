"""Tests for validation, mark history and semester records against hand-computed results."""

import hashlib
from datetime import datetime

import pytest

from marklake.operators import gold, progress, validation
from marklake.operators.bronze import with_version_hashes, select_new_versions
from marklake.operators.silver import silver_from_sheets, version_history
from marklake.sources.scratch import checkpoint
from tests.rows import NAN, day, make_df, collect_sorted, make_submission


def make_versions_df(spark, *rows):
    return with_version_hashes(make_df(spark, "submissions", list(rows)))


def test_validation_lists_all_errors_in_order(spark):
    rows = [
        make_submission(1, 1, name="\t", quiz1_marks=10, final_marks=0, age=-5),
        make_submission(
            2, None, name=" ", quiz3_marks=NAN, previous_gpa=4.01, labs_attended=None
        ),
    ]
    submissions_df = make_df(spark, "submissions", rows)
    assert collect_sorted(validation.valid_rows(submissions_df), "submission_id") == [
        (1,)
    ]
    assert validation.invalid_rows(submissions_df).first().errors == [
        "missing student_id",
        "missing name",
        "invalid quiz3_marks",
        "invalid previous_gpa",
        "invalid labs_attended",
    ]


def test_hashes_skip_nulls_and_format_marks_with_decimal_point(spark):
    row = make_versions_df(
        spark, make_submission(1, 7, age=None, quiz1_marks=7.25)
    ).first()
    hash_input = "7|Ila Vorn|Female|7.25|7.0|7.0|21.0|35.0|2.5|10|5|2024-2"
    assert row.business_key == hashlib.md5(b"7|2024-2").hexdigest()
    assert row.record_hash == hashlib.md5(hash_input.encode()).hexdigest()


def test_batch_id_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_row = {
        **make_submission(1, 7),
        "loaded_at": datetime(2025, 3, 9, 2, 5, 9, 999),
    }
    bronze_df = select_new_versions(make_versions_df(spark, dst_gap_row))
    assert collect_sorted(bronze_df, "bronze_batch_id") == [("20250309_020509",)]


def test_versions_are_deduplicated_across_loads_but_not_within_a_load(spark):
    original = make_submission(1, 7, 0)
    duplicate = make_submission(2, 7, 0)
    reloaded = make_submission(4, 7, 2)
    updated = make_submission(3, 7, 1, final_marks=5)
    bronze_df = select_new_versions(
        make_versions_df(spark, reloaded, updated, duplicate, original)
    )
    assert collect_sorted(bronze_df, "submission_id") == [(1,), (2,), (3,)]
    history = collect_sorted(
        version_history(bronze_df), "version_no", "valid_to", "letter_grade"
    )
    assert history == [(1, day(1), "B"), (2, None, "D")]


@pytest.mark.parametrize("partial_loads, kept", [(False, [4]), (True, [2, 4])])
def test_existing_version_is_reingested_only_within_same_partial_load(
    spark, partial_loads, kept
):
    existing_df = make_versions_df(spark, make_submission(1, 7, loaded=5))
    incoming_df = make_versions_df(
        spark,
        make_submission(2, 7, 5),
        make_submission(3, 7, 1),
        make_submission(4, 8, 5),
    )
    new_versions_df = select_new_versions(incoming_df, existing_df, partial_loads)
    assert collect_sorted(new_versions_df, "submission_id") == [
        (submission_id,) for submission_id in kept
    ]


def test_rejected_row_is_fixed_only_by_strictly_later_load(spark):
    rejected = [(1, 7, 1), (2, 7, 3), (3, 8, 1), (4, None, 1)]
    rows = [make_submission(*row, final_marks=51) for row in rejected]
    rows += [make_submission(10 + load_day, 7, load_day) for load_day in (1, 2, 3)]
    recovery_df = validation.quarantine_recovery(make_df(spark, "submissions", rows))
    assert collect_sorted(recovery_df, "submission_id", "state", "fixed_at") == [
        (1, "fixed", day(2)),
        (2, "covered", None),
        (3, "open", None),
        (4, "no_key", None),
    ]


@pytest.fixture(scope="module")
def silver(spark):
    """Student 1 has grades 7, 4 and 5 and skips a semester; the others have one semester each."""
    finals = [(1, "s1", 35), (1, "s2", 5), (1, "s4", 15)]
    finals += [(2, "s1", 35), (3, "s1", 5), (4, "s3", 50)]
    rows = [
        make_submission(n, student_id, semester=semester, final_marks=final_marks)
        for n, (student_id, semester, final_marks) in enumerate(finals)
    ]
    return checkpoint(silver_from_sheets(make_df(spark, "submissions", rows)))


def test_tied_students_share_a_rank_and_leave_a_gap(silver):
    first_semester_df = gold.student_summary(silver).filter("semester = 's1'")
    assert collect_sorted(first_semester_df, "student_id", "rank_in_semester") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_transcript_omits_skipped_semester(silver):
    assert collect_sorted(
        progress.student_transcript(silver).filter("student_id = 1"), "*"
    ) == [
        (1, "s1", 1, 7, 7, None, 1, 0),
        (1, "s2", 2, 4, 5.5, -3, 1, 1),
        (1, "s4", 3, 5, pytest.approx(16 / 3), 1, 1, 2),
    ]


def test_skipped_semester_counts_as_transition_to_none(silver):
    assert collect_sorted(progress.grade_transitions(silver), "*") == [
        ("s1", "B", "D", 1, 0.5),
        ("s1", "B", "none", 1, 0.5),
        ("s1", "D", "none", 1, 1),
        ("s2", "D", "none", 1, 1),
        ("s3", "A", "none", 1, 1),
    ]
