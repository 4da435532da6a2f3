"""Segment semester records using k-means on standardised marks and attendance.

Centroids are initialised from the letter grade means, and no iteration increases the within-cluster
variance. Segments are therefore at least as compact as the letter grades and need no random seed.
MLlib's ``KMeans`` does not accept initial centroids, so iterations use DataFrame aggregations.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    element_at,
    lit,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from marklake.sources.inputs import create_local_df
from marklake.sources.scratch import cached, checkpoint
from marklake.sources.tables import Table

FEATURES = (
    "quiz_total_30",
    "midterm_marks",
    "final_marks",
    "previous_gpa",
    "attendance_ratio",
)
NUM_SEGMENTS = 5

# K-means has converged when at most this fraction of the points would be reassigned.
_REASSIGNMENT_TOLERANCE = 0.02

# Squared distances up to this value are treated as zero, to allow for floating-point error.
_SQUARED_DISTANCE_EPSILON = 1e-18

_MODEL_SCHEMA = (
    "segment int, size bigint, mean_grade_10 double, feature string, "
    "feature_mean double, feature_stddev double, segment_mean double"
)

_Point = Sequence[float]
_Scaling = Mapping[str, tuple[float, float]]


class _Segment(NamedTuple):
    """Statistics for the cluster with id ``place``; ``moved`` counts points reassigned to it."""

    place: int
    size: int
    moved: int
    mean_grade_10: float
    mean: _Point


def segment_records(silver: DataFrame, model_table: Table) -> DataFrame:
    """Return each record's ``segment``, numbered by mean grade, and ``distance`` to its centroid.

    The scaling parameters and each segment's size and centroid are saved to ``model_table``.
    """
    key_cols = ("student_id", "semester")
    records = checkpoint(
        silver.select(*key_cols, "grade_10", "letter_grade", *FEATURES)
    )
    scaling = _fit_scaling(records)
    points = records.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in scaling.items()
        }
    )
    with cached(points.drop(*key_cols)) as training_points:
        centres, segments = _fit_kmeans(training_points)
    segments.sort(key=lambda segment: (segment.mean_grade_10, segment.place))
    _save_model(segments, scaling, model_table)

    if not segments:
        return records.select(
            *key_cols, lit(1).alias("segment"), lit(0.0).alias("distance")
        )
    cluster_ids = lit([segment.place for segment in segments])
    squared_distances = _squared_distances([segment.mean for segment in segments])
    return (
        points.withColumn(
            "segment", array_position(cluster_ids, _nearest_centre(centres)).cast("int")
        )
        .withColumn("distance", sqrt(element_at(squared_distances, col("segment"))))
        .select(*key_cols, "segment", "distance")
    )


def _fit_scaling(records: DataFrame) -> _Scaling:
    """Compute each feature's mean and sample standard deviation (0 for a constant feature)."""
    feature_stats = [
        struct(
            avg(name), when(F.min(name) < F.max(name), stddev_samp(name)).otherwise(0.0)
        )
        for name in FEATURES
    ]
    return dict(zip(FEATURES, records.agg(*feature_stats).first()))


def _fit_kmeans(points: DataFrame) -> tuple[list[_Point], list[_Segment]]:
    """Run Lloyd's algorithm and return the centres used for assignment and their segments."""
    centres: list[_Point] = []
    cluster_id = F.ascii("letter_grade")
    segments = _compute_segment_stats(points, cluster_id, cluster_id)
    while segments:
        means = [segment.mean for segment in segments]
        extra_centres = (
            _farthest_point(points, means) if len(means) < NUM_SEGMENTS else []
        )
        next_cluster_id = _nearest_centre(means + extra_centres)
        next_segments = _compute_segment_stats(points, next_cluster_id, cluster_id)
        reassigned_count = sum(segment.moved for segment in next_segments)
        point_count = sum(segment.size for segment in next_segments)
        if (
            centres
            and not extra_centres
            and reassigned_count <= _REASSIGNMENT_TOLERANCE * point_count
        ):
            break
        centres, cluster_id, segments = (
            means + extra_centres,
            next_cluster_id,
            next_segments,
        )
    return centres, segments


def _compute_segment_stats(
    points: DataFrame, cluster_id: Column, previous_cluster_id: Column
) -> list[_Segment]:
    segments = (
        points.withColumns({"place": cluster_id, "place_before": previous_cluster_id})
        .groupBy("place")
        .agg(
            count("*"),
            count_if(col("place") != col("place_before")),
            avg("grade_10"),
            array(*map(avg, FEATURES)),
        )
    )
    return sorted(_Segment(*row) for row in segments.collect())


def _farthest_point(points: DataFrame, centres: Sequence[_Point]) -> list[_Point]:
    """Find the point farthest from any centre to seed a new cluster; empty if all are on centres."""
    min_squared_distance = array_min(_squared_distances(centres))
    squared_distance, point = points.agg(
        F.max(struct(min_squared_distance, array(*FEATURES)))
    ).first()[0]
    return [point] if squared_distance > _SQUARED_DISTANCE_EPSILON else []


def _nearest_centre(centres: Sequence[_Point]) -> Column:
    distances = _squared_distances(centres)
    return array_position(distances, array_min(distances))


def _squared_distances(centres: Sequence[_Point]) -> Column:
    coordinates = [col(name) for name in FEATURES]
    return array(
        *(sum((x - c) ** 2 for x, c in zip(coordinates, centre)) for centre in centres)
    )


def _save_model(segments: Sequence[_Segment], scaling: _Scaling, table: Table) -> None:
    rows = [
        {
            "segment": segment_id,
            "size": segment.size,
            "mean_grade_10": segment.mean_grade_10,
            "feature": name,
            "feature_mean": scaling[name][0],
            "feature_stddev": scaling[name][1],
            "segment_mean": coordinate,
        }
        for segment_id, segment in enumerate(segments, start=1)
        for name, coordinate in zip(FEATURES, segment.mean)
    ]
    table.replace(create_local_df(table.spark, rows, _MODEL_SCHEMA))
