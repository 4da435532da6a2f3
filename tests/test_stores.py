"""Check the stores against a sequential replay of request logs with many conflicts."""

import logging
import random
from unittest.mock import Mock

import pytest

from marklake.operators import profiles, scores, search
from marklake.operators.records import with_patch_counts
from marklake.operators.reports import top_students
from marklake.plans import stores
from marklake.plans.results import sync_scores
from marklake.plans.seeding import read_lines, seed_stores
from marklake.sources.scratch import checkpoint
from tests import one_by_one
from tests.comparing import assert_same_rows
from tests.rows import (
    HEADER,
    NAN,
    day,
    make_df,
    collect_sorted,
    make_request,
    score,
    make_sheet_row,
    student,
    make_submission,
)

OPS = ["create"] * 4 + ["patch"] * 5 + ["delete", "get", "put"]


def generate_skewed_profile_log(seed, num_requests, num_students, num_emails):
    """Generate profiles and a log where one student and one email each get a third of requests."""
    rng = random.Random(seed)

    def generate_email():
        return rng.choice(
            [None, "hot@post.example", f"{rng.randrange(num_emails)}@post.example"]
        )

    deleted_flags = [False] * 4 + [True, None]
    initial_rows = [
        student(n, generate_email(), rng.choice(deleted_flags))
        for n in range(0, num_students, 3)
    ]
    requests = [
        make_request(
            request_id,
            rng.choice(OPS),
            rng.choice(
                [1, rng.randrange(num_students), rng.randrange(num_students) or None]
            ),
            name=rng.choice(["Ila", "Bo", "", "Ila", "Bo", None, "n" * 101]),
            email=generate_email(),
            age=request_id,
        )
        for request_id in rng.sample(range(num_requests), num_requests)
    ]
    return initial_rows, requests


def assert_profiles_replay(spark, initial_rows, requests):
    expected_state, outcomes = one_by_one.replay_profiles(initial_rows, requests)
    students_df = make_df(spark, "students", initial_rows)
    resolved_df = checkpoint(
        profiles.resolve_requests(
            students_df, make_df(spark, "student_requests", requests)
        )
    )
    assert dict(collect_sorted(resolved_df, "request_id", "outcome")) == outcomes
    columns = (*profiles.PROFILE_COLUMNS, "is_deleted", "patches_applied")
    updated_df = profiles.apply_requests(students_df, resolved_df)
    result = collect_sorted(
        with_patch_counts(updated_df, resolved_df, "student_id"), *columns
    )
    assert_same_rows(result, [map(row.get, columns) for row in expected_state.values()])
    return outcomes


def test_email_conflicts_in_small_components(spark):
    outcomes = assert_profiles_replay(
        spark, *generate_skewed_profile_log(1, 3000, 400, 300)
    )
    assert len(set(outcomes.values())) == 10


@pytest.mark.parametrize("too_large_for_a_task", [False, True])
def test_long_email_reassignment_chain_breaks_at_first_rejection(
    spark, session_as_if_large, too_large_for_a_task
):
    spark = session_as_if_large if too_large_for_a_task else spark
    initial_rows = [student(n, f"{n}@post.example") for n in range(1, 501)]
    requests = [
        make_request(n, "patch", n, email=f"{n - 1}@post.example")
        for n in range(1, 501)
        if n != 200
    ]
    outcomes = assert_profiles_replay(spark, initial_rows, requests)
    assert list(outcomes.values()) == ["updated"] * 199 + ["email_taken"] * 300


@pytest.mark.usefixtures("as_if_large")
def test_rejection_chain_pass_count_is_independent_of_partition_count(
    spark, configure, caplog
):
    initial_rows = [student(n, f"{n}@post.example") for n in range(201)]
    requests = [
        make_request(n, "patch", n, email=f"{n - 1}@post.example")
        for n in range(1, 201)
    ]
    with caplog.at_level(logging.INFO, "marklake.operators.email_clashes"):
        for num_partitions in ("3", "9"):
            configure({"spark.sql.shuffle.partitions": num_partitions})
            assert set(
                assert_profiles_replay(spark, initial_rows, requests).values()
            ) == {"email_taken"}
    assert [record.args for record in caplog.records if "passes" in record.msg] == [
        (2,),
        (2,),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_email_conflicts_in_component_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr("marklake.operators.email_clashes._GROUPS_PER_PERIOD", 1)
    initial_rows, requests = generate_skewed_profile_log(2, 90, 24, 8)
    initial_rows.append(student(100, "left@post.example"))
    requests += [
        make_request(100, "create", 101, name="Bo", email="left@post.example"),
        make_request(101, "patch", 100, email="hot@post.example"),
        make_request(102, "create", 101, name="Bo", email="left@post.example"),
        make_request(103, "patch", 100, email="new@post.example"),
        make_request(104, "create", 101, name="Bo", email="left@post.example"),
        make_request(105, "patch", 101, email="left@post.example"),
    ]
    outcomes = assert_profiles_replay(spark, initial_rows, requests)
    assert list(outcomes.values())[-6:] == ["email_taken"] * 3 + [
        "updated",
        "created",
        "updated",
    ]


@pytest.mark.usefixtures("as_if_large")
def test_score_replay_with_skewed_student_ids(spark, tmp_path):
    rng = random.Random(5)
    initial_rows = [
        score(n, n % 12, rng.choice([False, False, True, None])) for n in range(20)
    ]
    requests = []
    for request_id in rng.sample(range(-100, 500), 600):
        values = make_sheet_row(
            rng.choice([1, rng.randrange(60), rng.randrange(60) or None]),
            name=rng.choice([f"Name {request_id}"] * 5 + [None, "n" * 101]),
            quiz1_marks=rng.choice([7.25, 7.35, 7.45, 3.0, 4.0, 10.04, NAN, None]),
            final_marks=rng.choice([rng.randrange(5000) / 100] * 4 + [None]),
            labs_attended=rng.choice([None, -1, 4]),
        )
        requests.append(
            make_request(request_id, rng.choice(OPS + ["delete"]), **values)
        )
    expected_state, outcomes = one_by_one.replay_scores(initial_rows, requests)

    store = stores.Store(
        spark, str(tmp_path), "scores", make_df(spark, "scores", initial_rows)
    )
    result = stores.replay_scores(store, make_df(spark, "score_requests", requests))
    assert dict(collect_sorted(result.settled, "request_id", "outcome")) == outcomes
    columns = ("student_id", "name", *scores.PATCH_COLUMNS)
    current_rows = collect_sorted(
        store.read().filter("NOT is_deleted AND is_superseded IS NOT TRUE"), *columns
    )
    assert_same_rows(
        current_rows, [map(row.get, columns) for row in expected_state.values()]
    )

    ids = collect_sorted(store.read(), "score_id")
    assert len(set(ids)) == len(ids) == len(initial_rows) + result.counts["created"]
    accepted = ("created", "updated", "deleted", "found")
    rejections = {
        request_id: reason
        for request_id, reason in outcomes.items()
        if reason not in accepted
    }
    assert (
        dict(collect_sorted(store.quarantine.read(), "request_id", "reason"))
        == rejections
    )


def test_score_replay_is_independent_of_batch_boundaries(spark, tmp_path):
    rng = random.Random(8)
    initial_rows = [score(n, n % 10, final_marks=n) for n in range(20)]
    requests = [
        make_request(0, "delete", 1),
        make_request(1, "create", **make_sheet_row(1)),
    ]
    requests += [
        make_request(
            n,
            rng.choice(OPS + ["delete"] * 4),
            **make_sheet_row(rng.randrange(12), final_marks=n),
        )
        for n in range(2, 50)
    ]
    expected_state, outcomes = one_by_one.replay_scores(initial_rows, requests)

    store = stores.Store(
        spark, str(tmp_path), "scores", make_df(spark, "scores", initial_rows)
    )
    for batch in (requests[:1], requests[1:17], requests[17:]):
        result = stores.replay_scores(store, make_df(spark, "score_requests", batch))
        assert (
            set(collect_sorted(result.settled, "request_id", "outcome"))
            <= outcomes.items()
        )
    current_rows = collect_sorted(
        scores.current_scores(store.read()), "student_id", "final_marks"
    )
    assert current_rows == sorted(
        (key, row["final_marks"]) for key, row in expected_state.items()
    )


def test_jobs_keep_all_scores_graded_and_preserve_schema(spark, tmp_path):
    initial_df = make_df(spark, "scores", [score(n, n) for n in (1, 2, 3)])
    all_stores = stores.Stores.at(spark, str(tmp_path), scores=initial_df)
    store = all_stores.scores
    stores.soft_delete(
        store, make_df(spark, "score_requests", [make_request(1, "delete", 3)])
    )
    expected_dtypes = store.read().dtypes

    lines_df = make_df(
        spark, "csv_lines", [{"line_id": 1, "line": "4,Ila,20,F,7,7,7,21,35,2.5,10,5"}]
    )
    summary = seed_stores(lines_df, all_stores).class_summary
    assert (summary["pass_count"], summary["pass_rate_pct"]) == (3, 100)
    stores.patch_scores(
        store, make_df(spark, "score_requests", [make_request(2, "patch", 1)])
    )
    assert (
        store.read().dtypes == expected_dtypes
        and collect_sorted(store.read(), "grade") == [("B",)] * 4
    )


def test_sync_scores_is_idempotent(spark, tmp_path):
    initial_rows = [
        score(1, 1),
        score(2, 2),
        score(3, 3, labs_attended=None),
        score(4, 4, True),
    ]
    all_stores = stores.Stores.at(
        spark, str(tmp_path), scores=make_df(spark, "scores", initial_rows)
    )
    records = [
        make_submission(n, n, final_marks=35.25 if n == 2 else 35) for n in (1, 2, 3, 4)
    ]
    silver_df = make_df(
        spark,
        "submissions",
        [*records, make_submission(9, 1, 0, "2023-1", final_marks=0)],
    )
    first_counts, second_counts = (
        sync_scores(silver_df, all_stores, day(n)).counts for n in range(2)
    )

    assert first_counts == {"created": 1, "updated": 2, "unchanged": 1, "notified": 2}
    assert second_counts == {"unchanged": 4, "notified": 0}
    columns = ("score_id", "student_id", "total_score", "updated_at")
    assert collect_sorted(all_stores.scores.read(), *columns) == [
        (1, 1, 70, None),
        (2, 2, 70.25, day(0)),
        (3, 3, 70, day(0)),
        (4, 4, 70, None),
        (5, 4, 70, None),
    ]
    assert collect_sorted(all_stores.notifications.read(), "recipient_id") == [
        ("2",),
        ("4",),
    ]


def test_successive_jobs_update_the_same_score_store(spark, tmp_path):
    store = stores.Store(spark, str(tmp_path), "scores")
    steps = [
        (
            stores.insert_scores,
            [make_request(6 + n, "create", **make_sheet_row(n)) for n in (1, 2)],
        ),
        (
            stores.soft_delete,
            [make_request(1, "delete", 1), make_request(2, "delete", 1)],
        ),
        (
            stores.insert_scores,
            [make_request(n, "create", **make_sheet_row(n)) for n in (1, 2)],
        ),
        (
            stores.patch_scores,
            [make_request(1, "patch", 1, final_marks=50), make_request(2, "patch", 3)],
        ),
    ]
    counts = [
        job(store, make_df(spark, "score_requests", requests), day(day_offset)).counts
        for day_offset, (job, requests) in enumerate(steps)
    ]
    assert counts == [
        {"created": 2},
        {"deleted": 1, "not_found": 1},
        {"created": 1, "duplicate": 1},
        {"updated": 1, "not_found": 1},
    ]
    columns = (
        "score_id",
        "student_id",
        "grade",
        "is_deleted",
        "created_at",
        "updated_at",
    )
    assert collect_sorted(store.read(), *columns) == [
        (1, 1, "B", True, day(0), day(1)),
        (2, 2, "B", False, day(0), None),
        (3, 1, "A", False, day(2), day(3)),
    ]
    lookup_df = scores.lookup_scores(
        store.read(), spark.range(1, 5).toDF("score_id"), by="score_id"
    )
    assert collect_sorted(lookup_df, "score_id", "found") == [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
    ]


def test_retry_completes_pending_writes_without_reapplying_delete(
    spark, tmp_path, monkeypatch
):
    initial_df = make_df(spark, "scores", [score(1, 7), score(2, 7)])
    deletes_df = make_df(
        spark,
        "score_requests",
        [make_request(1, "delete", 7), make_request(2, "delete", 8)],
    )
    store = stores.Store(spark, str(tmp_path), "scores", initial_df, batch_tag="monday")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store, "refuse", Mock(side_effect=OSError))
        stores.soft_delete(store, deletes_df)

    for _ in range(2):
        assert stores.soft_delete(store, deletes_df).counts == {
            "deleted": 1,
            "not_found": 1,
        }
    assert collect_sorted(store.read(), "score_id", "is_deleted") == [
        (1, False),
        (2, True),
    ]
    assert collect_sorted(store.quarantine.read(), "request_id", "reason") == [
        (2, "not_found")
    ]


def test_seed_stores_is_idempotent(spark, tmp_path):
    lines = [
        "1, Ila ,20,Female,7,7,7,21,35,2.5,10,5",
        "1,Twin,20,Female,1,1,1,1,1,1,1,1",
        "S-2,Bo",
    ]
    lines_df = make_df(
        spark,
        "csv_lines",
        [{"line_id": n, "line": line} for n, line in enumerate(lines)],
    )
    student_store, score_store, notification_store = all_stores = stores.Stores.at(
        spark, str(tmp_path)
    )
    first_run, second_run = (
        seed_stores(lines_df, all_stores, "uni.example") for _ in range(2)
    )

    assert (
        first_run.student_counts
        == first_run.score_counts
        == {"created": 1, "skipped": 1, "failed": 1}
    )
    assert (
        second_run.student_counts
        == second_run.score_counts
        == {"skipped": 2, "failed": 1}
    )
    assert second_run.class_summary["avg_total_score"] == 70
    assert collect_sorted(student_store.read(), "name", "email") == [
        ("Ila", "student1@uni.example")
    ]
    assert collect_sorted(score_store.read(), "name", "gender", "total_score") == [
        ("Ila", "Female", 70)
    ]
    title = "✅ Result: PASS — 70.0/100"
    body = "Student 1: total_score=70.0, grade=B, result=PASS."
    assert collect_sorted(notification_store.read(), "channel", "title", "body") == [
        ("in_app", title, body)
    ]


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {"a.csv": range(40, 20, -1), "b.csv": range(100, 200)}
    for name, numbers in files.items():
        (tmp_path / name).write_text("\n".join([HEADER, *map(str, numbers)]))
    expected = [str(number) for numbers in files.values() for number in numbers]
    assert collect_sorted(read_lines(spark, str(tmp_path)), "*") == list(
        enumerate(expected, 1)
    )


def test_pagination_returns_correct_rows_at_large_offset(spark):
    page_df = search.get_page(
        spark.range(150_003, 0, -1), "id", page=1_501, page_size=100
    )
    assert collect_sorted(page_df, "*") == [
        (150_001, 150_003),
        (150_002, 150_003),
        (150_003, 150_003),
    ]


def test_score_filter_matches_full_gender_and_search_matches_substrings(spark):
    genders = ["Male", "Female", "male ", "m\\le", None]
    graded_df = scores.graded_live_scores(
        make_df(
            spark,
            "scores",
            [score(n, n, gender=gender) for n, gender in enumerate(genders)],
        )
    )
    students_df = make_df(
        spark, "students", [student(n, gender=g) for n, g in enumerate(genders)]
    )
    assert collect_sorted(
        search.filter_scores(graded_df, "pass", "b", "MALE"), "score_id"
    ) == [(0,)]
    assert collect_sorted(
        search.filter_scores(graded_df, gender="m\\l_"), "score_id"
    ) == [(3,)]
    assert collect_sorted(
        search.search_students(students_df, "male", "A_v"), "student_id"
    ) == [(0,), (1,), (2,)]
    assert (
        search.search_students(students_df).count()
        == search.filter_scores(graded_df).count()
        == 5
    )
    last_page_df = search.get_page(graded_df, "score_id", page=3, page_size=2)
    assert collect_sorted(last_page_df, "score_id", "total_matches") == [(4, 5)]
    for page, page_size in [(0, 20), (1, 0), (1, 101)]:
        with pytest.raises(ValueError):
            search.get_page(graded_df, "score_id", page, page_size)
    with pytest.raises(ValueError):
        top_students(graded_df, 51)
