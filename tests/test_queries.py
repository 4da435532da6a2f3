"""Check every query against reference SQL, a sequential request replay, or its expected keys."""

import pyarrow.parquet as pq
import pytest

from marklake.queries.catalog import QUERIES
from marklake.queries.layers_sql import SILVER
from marklake.queries.notifications_sql import NOTIFICATIONS_WITH_RECEIPTS
from marklake.queries.stores_sql import SCORE_STORE_REPLAY
from marklake.queries.streams_sql import TRACED_INBOXES
from marklake.queries.subjects_sql import SUBJECT_STATS
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    get_reference_sql,
)
from tests.one_by_one import replay_profiles

_LATEST_SEMESTER = f"(FROM {SILVER} QUALIFY semester = max(semester) OVER ())"

# Exact columns and reference SQL for each approximate query. `test_estimates` checks the rest.
EXACT_PARTS = {
    "approx_grade_quantiles": (
        ["semester", "percentile", "row_count"],
        f"""SELECT semester, unnest([1, 10, 25, 50, 75, 90, 99]) AS percentile, row_count
        FROM (SELECT semester, count(*) AS row_count FROM {SILVER} GROUP BY ROLLUP (semester))""",
    ),
    "approx_notification_reach": (
        ["event_type", "week_start", "sent_count"],
        """SELECT event_type, date_trunc('week', created_at)::DATE AS week_start,
            count(*) AS sent_count
        FROM notifications WHERE status = 'sent' AND created_at IS NOT NULL GROUP BY ALL""",
    ),
    "approx_overused_student_ids": (
        ["semester", "student_id"],
        """SELECT semester, student_id FROM submissions WHERE student_id IS NOT NULL GROUP BY 1, 2
        QUALIFY count(*) >= 0.015 * sum(count(*)) OVER (PARTITION BY semester)""",
    ),
    "subject_difficulty_fit": (
        ["subject", "enrollments"],
        f"SELECT subject, enrollments FROM ({SUBJECT_STATS})",
    ),
    "at_risk_classifier": (
        ["student_id", "label_at_risk"],
        f"SELECT student_id, (grade_10 < 5.5)::INT AS label_at_risk FROM {_LATEST_SEMESTER}",
    ),
    "dropout_prediction": (
        ["student_id", "held_out", "dropped_out"],
        f"""SELECT student_id, student_id % 5 = 0 AS held_out,
            (status = 'inactive')::INT AS dropped_out
        FROM students SEMI JOIN {SILVER} USING (student_id)
        WHERE NOT is_deleted AND role = 'student'
            AND status IN ('active', 'graduated', 'inactive')""",
    ),
    "final_mark_forecast": (
        ["student_id", "final_marks"],
        f"SELECT student_id, final_marks FROM {_LATEST_SEMESTER}",
    ),
    "student_segments": (
        ["student_id", "semester"],
        f"SELECT student_id, semester FROM {SILVER}",
    ),
}


@pytest.fixture(scope="module")
def results(start_queries, spark, tables):
    return start_queries(spark, tables)


def run_profile_replay(tables, op):
    students, requests = (
        pq.read_table(f"{tables}/{name}.parquet").to_pylist()
        for name in ("students", "student_requests")
    )
    requests = [request for request in requests if op in (None, request["op"])]
    return requests, *replay_profiles(students, requests)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(name, results, tables):
    assert_matches_sql(results[name].result(), get_reference_sql(name), tables)


@pytest.mark.parametrize("name", EXACT_PARTS)
def test_approximate_query_matches_reference_sql_on_exact_columns(
    name, results, tables
):
    columns, sql = EXACT_PARTS[name]
    assert_matches_sql(results[name].result().select(*columns), sql, tables)


@pytest.mark.parametrize(
    "name, op", [("student_store_replay", None), ("patch_students", "patch")]
)
def test_profile_store_matches_sequential_replay(name, op, results, tables):
    _, store, _ = run_profile_replay(tables, op)
    result_df = results[name].result()
    assert_same_rows(
        result_df.collect(), [map(row.get, result_df.columns) for row in store.values()]
    )


@pytest.mark.parametrize("name", ["insert_students"])
def test_profile_insert_outcomes_match_sequential_replay(name, results, tables):
    requests, store, outcomes = run_profile_replay(tables, "create")
    expected = []
    for request in requests:
        outcome = outcomes[request["request_id"]]
        row = store[request["student_id"]] if outcome == "created" else {}
        request_values = map(request.get, ("request_id", "student_id", "email"))
        expected.append((*request_values, outcome, row.get("role"), row.get("status")))
    assert_same_rows(results[name].result().collect(), expected)


@pytest.mark.parametrize("name", ["student_request_outcomes"])
def test_profile_outcomes_are_counted(name, results, tables):
    requests, _, outcomes = run_profile_replay(tables, None)
    counts = to_multiset(
        (request["op"], outcomes[request["request_id"]]) for request in requests
    )
    assert_same_rows(
        results[name].result().collect(), [(*key, n) for key, n in counts.items()]
    )


@pytest.mark.parametrize("name", ["inbox_stream"])
def test_streamed_inboxes_match_reference_sql_and_have_unique_ids(
    name, results, tables
):
    inboxes_df = results[name].result()
    assert_matches_sql(inboxes_df.drop("notification_id"), TRACED_INBOXES, tables)
    rows = inboxes_df.collect()
    referenced_ids = pq.read_table(f"{tables}/read_receipts.parquet")[
        "notification_id"
    ].to_pylist()
    assert len({row.notification_id for row in rows}) == len(rows)
    assert {row.notification_id for row in rows if row.is_new}.isdisjoint(
        referenced_ids
    )


@pytest.mark.parametrize("name", ["student_enquiries"])
def test_enquiries_reflect_state_after_full_log_replay(name, results, tables):
    result_df = results[name].result()
    _, store, _ = run_profile_replay(tables, None)
    for row in result_df.collect():
        has_profile = store.get(row.student_id, {}).get("is_deleted") is False
        profile = store[row.student_id] if has_profile else {}
        assert row[1:5] == (has_profile, *map(profile.get, ("name", "email", "status")))
    sql = f"""
        SELECT student_id, grade IS NOT NULL AS has_score, total_score, grade, attendance_rate,
            if(total_score >= 50, '✅ PASSED', '❌ FAILED') || ' with ' || total_score || '/100'
                AS message, coalesce(total, 0) AS notification_count,
            coalesce(unread, 0) AS unread_count, latest_notification_id
        FROM (SELECT student_id FROM student_requests WHERE op = 'get'
              UNION SELECT student_id FROM score_requests WHERE op = 'get')
        LEFT JOIN ({SCORE_STORE_REPLAY}) USING (student_id)
        LEFT JOIN (
            SELECT recipient_id, count(*) AS total,
                count(*) FILTER (WHERE NOT (is_read OR opened OR swept)) AS unread,
                first(notification_id ORDER BY created_at DESC NULLS LAST, notification_id DESC)
                    AS latest_notification_id
            FROM {NOTIFICATIONS_WITH_RECEIPTS} GROUP BY recipient_id
        ) ON recipient_id = student_id::VARCHAR
        WHERE student_id IS NOT NULL"""
    assert_matches_sql(
        result_df.drop("has_profile", "name", "email", "status"), sql, tables
    )
