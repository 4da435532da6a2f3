"""Tests for sketches against exact counts, and models against direct solutions and holdout data."""

import random

import numpy as np
import pytest

from marklake.models.difficulty import fit_subject_difficulty
from marklake.models.outcomes import (
    COURSEWORK,
    forecast_finals,
    predict_at_risk,
    predict_dropout,
)
from marklake.models.segments import FEATURES, segment_records
from marklake.operators import sketches
from marklake.operators.gold import ml_features
from marklake.operators.grading import with_ten_point_grades
from marklake.operators.subjects import grade_sittings
from marklake.queries.datasets import read_semester_records
from marklake.sources.inputs import read_input
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table
from tests.rows import NAN, make_df, collect_sorted, make_exam_record, make_submission

KEY_COLUMNS = ["student_id", "semester"]


@pytest.fixture(scope="module")
def larger_tables(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def silver(spark, larger_tables):
    return checkpoint(read_semester_records(spark, larger_tables))


@pytest.fixture(scope="module")
def records(silver):
    return local(silver)


@pytest.fixture
def model_table(spark, tmp_path):
    return Table(spark, str(tmp_path))


def local(df):
    return df.toArrow().to_pandas()


def make_graded_df(spark, submissions):
    return with_ten_point_grades(make_df(spark, "submissions", submissions))


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    concordant_pairs = (
        scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return concordant_pairs / (positives * negatives)


def test_quantiles_are_within_rank_error_tolerance(silver, records):
    quantiles = sketches.score_quantiles(silver).collect()
    assert len(quantiles) == 7 * (records.semester.nunique() + 1)
    for semester, percentile, row_count, cutoff in quantiles:
        totals = (
            records[records.semester == semester] if semester else records
        ).total_score_100
        assert row_count == len(totals) and cutoff in totals.values
        assert (totals < cutoff).sum() <= (percentile / 100 + 0.005) * row_count + 1
        assert (totals <= cutoff).sum() >= (percentile / 100 - 0.005) * row_count - 1


def test_notification_reach_counts_distinct_recipients_across_weeks(spark):
    notifications_df = spark.range(90_002).selectExpr(
        "'notice' AS event_type",
        "if(id = 90000, 'failed', 'sent') AS status",
        "string(id % 30000 + id div 30000 * 10000) AS recipient_id",
        "if(id = 90001, NULL, TIMESTAMP_NTZ '2025-01-05 23:59:59' + "
        "make_dt_interval(int(id div 30000 * 7))) AS created_at",
    )
    weeks = collect_sorted(
        sketches.notification_reach(notifications_df), "string(week_start)", "*"
    )
    assert [week[0] for week in weeks] == ["2024-12-30", "2025-01-06", "2025-01-13"]
    assert [week[3] for week in weeks] == [30_000] * 3
    assert [week[4] for week in weeks] == pytest.approx([30_000] * 3, rel=0.05)
    assert [week[5] for week in weeks] == pytest.approx(
        [30_000, 40_000, 50_000], rel=0.05
    )


def test_detects_frequent_student_ids_in_high_cardinality_data(spark):
    student_id_expr = (
        "CASE WHEN n < 20 THEN -1 WHEN n < 29 THEN -2 WHEN n < 362 THEN -3 ELSE id END"
    )
    df = spark.range(100_000).selectExpr(
        "'s' AS semester", "id % 1000 AS n", f"{student_id_expr} AS student_id"
    )
    null_ids_df = spark.range(50_000).selectExpr("'s'", "0", "NULL")
    frequent_ids = collect_sorted(
        sketches.find_frequent_student_ids(df.union(null_ids_df)), "*"
    )
    assert [row[:3] for row in frequent_ids] == [("s", -3, 100_000), ("s", -1, 100_000)]
    assert [row[3] for row in frequent_ids] == pytest.approx([33_300, 2_000], abs=1_000)


def test_subject_effects_match_closed_form_ridge_solution(spark):
    rng = random.Random(2)
    rows = [
        make_exam_record(
            f"S{rng.choice([0, n % 40])}",
            f"T{rng.randrange(9)}",
            n % 10,
            rng.randrange(10),
        )
        for n in range(300)
    ]
    rows += [make_exam_record("alone", "Solo", 9, 9)] * 2 + [
        make_exam_record("S1", "T1", NAN, 1)
    ]
    graded_df = grade_sittings(make_df(spark, "subject_scores", rows))
    exams_pdf = local(graded_df)
    subjects = sorted(set(exams_pdf.subject))
    indicators = [exams_pdf.subject == subject for subject in subjects]
    indicators += [
        exams_pdf.student_id == student_id for student_id in set(exams_pdf.student_id)
    ]
    design = np.column_stack(indicators).astype(float)
    mean_gpa = exams_pdf.gpa.mean()
    penalised_gram = design.T @ design + 5 * np.eye(len(indicators))
    effects = np.linalg.solve(penalised_gram, design.T @ (exams_pdf.gpa - mean_gpa))

    fitted_pdf = local(fit_subject_difficulty(graded_df)).sort_values("subject")
    assert list(fitted_pdf.adjusted_gpa) == pytest.approx(
        mean_gpa + effects[: len(subjects)], abs=1e-7
    )
    assert list(fitted_pdf.raw_gpa) == pytest.approx(
        list(exams_pdf.groupby("subject").gpa.mean())
    )
    assert list(fitted_pdf.enrollments) == list(exams_pdf.groupby("subject").size())
    assert fit_subject_difficulty(graded_df.limit(0)).collect() == []


def test_forecast_matches_least_squares_fit_on_earlier_semesters(
    silver, records, model_table
):
    train_pdf = records[records.semester < records.semester.max()]
    feature_cols = [*COURSEWORK, "one"]
    weights, *_ = np.linalg.lstsq(
        train_pdf.assign(one=1)[feature_cols], train_pdf.final_marks
    )
    forecast = forecast_finals(silver, model_table)
    scored_pdf = local(forecast.rows).merge(records.assign(one=1), on=KEY_COLUMNS)
    assert len(scored_pdf) == len(records) - len(train_pdf) == forecast.quality["rows"]
    assert list(scored_pdf.predicted_final) == pytest.approx(
        list(scored_pdf[feature_cols] @ weights), abs=1e-8
    )


def test_forecast_handles_constant_features_and_no_training_data(spark, model_table):
    train_rows = [
        make_submission(n, n, midterm_marks=n, quiz1_marks=n, final_marks=2 * n)
        for n in range(5)
    ]
    latest_rows = [
        make_submission(9, 9, semester="2025-1", midterm_marks=10, quiz1_marks=10)
    ]
    forecast_df = forecast_finals(
        make_graded_df(spark, train_rows + latest_rows), model_table
    ).rows
    assert forecast_df.first().predicted_final == pytest.approx(20)
    assert (
        forecast_finals(make_graded_df(spark, latest_rows), model_table)
        .rows.first()
        .predicted_final
        is None
    )


def test_risk_classifier_is_competitive_with_coursework_baseline(
    silver, records, model_table
):
    prediction = predict_at_risk(ml_features(silver), model_table)
    scored_pdf = local(prediction.rows).merge(records, on=KEY_COLUMNS)
    labels = scored_pdf.label_at_risk
    auc = area_under_roc(labels, scored_pdf.risk_probability)
    assert (
        auc
        > area_under_roc(
            labels, -scored_pdf.quiz_total_30 - scored_pdf.midterm_component_20
        )
        - 0.02
    )
    assert prediction.quality["area_under_roc"] == pytest.approx(auc, abs=0.001)
    assert prediction.quality["mean_squared_error"] < labels.var() / 2
    assert (scored_pdf.predicted_at_risk == (scored_pdf.risk_probability >= 0.5)).all()


def test_risk_classifier_has_no_label_leakage_from_latest_semester(spark, model_table):
    train_rows = [make_submission(n, n) for n in range(3)]
    latest_rows = [
        make_submission(n, n, semester="2025-1", final_marks=0) for n in range(9)
    ]
    prediction = predict_at_risk(
        ml_features(make_graded_df(spark, train_rows + latest_rows)), model_table
    )
    assert set(
        collect_sorted(prediction.rows, "label_at_risk", "predicted_at_risk")
    ) == {(1, 0)}
    assert prediction.quality["area_under_roc"] is None


def test_dropout_model_ranks_held_out_students_and_is_calibrated(
    spark, larger_tables, silver, records, model_table
):
    prediction = predict_dropout(
        silver, read_input(spark, larger_tables, "students"), model_table
    )
    first_semester_pdf = records.sort_values("semester").drop_duplicates("student_id")
    scored_pdf = local(prediction.rows).merge(first_semester_pdf, on="student_id")
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    train_pdf = scored_pdf[~scored_pdf.held_out]
    auc = area_under_roc(holdout_pdf.dropped_out, holdout_pdf.dropout_probability)
    assert auc > area_under_roc(holdout_pdf.dropped_out, -holdout_pdf.grade_10) - 0.03
    assert train_pdf.dropout_probability.mean() == pytest.approx(
        train_pdf.dropped_out.mean(), abs=0.01
    )


def test_segments_converge_with_inertia_at_most_letter_grade_baseline(
    silver, records, model_table
):
    segments_pdf = local(segment_records(silver, model_table)).merge(
        records, on=KEY_COLUMNS
    )
    features = segments_pdf[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(segments_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(scaled_features.to_numpy()[:, None] - centroids, axis=2)

    assert len(segments_pdf) == len(records) and sorted(set(segments_pdf.segment)) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert segments_pdf.groupby("segment").grade_10.mean().is_monotonic_increasing
    assert np.allclose(
        segments_pdf.distance,
        distances[segments_pdf.index, segments_pdf.segment - 1],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.97
    grade_residuals = scaled_features - scaled_features.groupby(
        segments_pdf.letter_grade
    ).transform("mean")
    assert (segments_pdf.distance**2).sum() <= (grade_residuals**2).to_numpy().sum()
    segment_sizes = dict(collect_sorted(model_table.read(), "segment", "size"))
    assert segment_sizes == segments_pdf.segment.value_counts().to_dict()


@pytest.mark.parametrize("points, segments", [(0, 0), (1, 1), (3, 3), (7, 5)])
def test_segment_count_for_single_grade_is_capped_by_distinct_points(
    spark, model_table, points, segments
):
    rows = [make_submission(n, n, previous_gpa=n // 2 / 3) for n in range(2 * points)]
    assignments = collect_sorted(
        segment_records(make_graded_df(spark, rows), model_table),
        "student_id",
        "segment",
    )
    assert {segment for _, segment in assignments} == set(range(1, segments + 1))
    assert [segment for _, segment in assignments[::2]] == [
        segment for _, segment in assignments[1::2]
    ]
