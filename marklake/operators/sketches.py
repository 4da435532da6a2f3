"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_LOG_REGISTERS = 14

# A frequent-items sketch of this size has an error below 0.2% of the row count.
_MAX_TRACKED_IDS = 2_000
_MIN_SHARE = 0.005


def score_quantiles(
    silver: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate total score percentiles per semester and overall (rows with a null semester)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        silver.rollup("semester")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("total_score_100", probabilities, _RANK_ACCURACY).alias(
                "cutoff"
            ),
            lit(list(percentiles)).alias("percentile"),
        )
        .select("semester", "row_count", inline(arrays_zip("percentile", "cutoff")))
        .select("semester", "percentile", "row_count", "cutoff")
    )


def notification_reach(notifications: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct recipients per event type.

    The cumulative count merges the weekly sketches, so the notifications are scanned only once.
    """
    created_at = col("created_at")
    # Hash the recipient ID because the sketch ignores empty strings.
    weekly_sketch = hll_sketch_agg(xxhash64("recipient_id"), _LOG_REGISTERS)
    weekly_stats = (
        notifications.filter((col("status") == "sent") & created_at.isNotNull())
        .groupBy(
            "event_type", trunc(created_at.cast("date"), "week").alias("week_start")
        )
        .agg(count("*").alias("sent_count"), weekly_sketch.alias("reached"))
    )
    cumulative_sketch = hll_union_agg("reached").over(
        Window.partitionBy("event_type").orderBy("week_start")
    )
    return weekly_stats.select(
        "event_type",
        "week_start",
        "sent_count",
        hll_sketch_estimate("reached").alias("weekly_reach"),
        hll_sketch_estimate(cumulative_sketch).alias("reach_to_date"),
    )


def find_frequent_student_ids(sheets: DataFrame, share: float = 0.015) -> DataFrame:
    """Find IDs, such as placeholders, estimated to make up at least ``share`` of a semester's rows."""
    if not _MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {_MIN_SHARE} and 1")
    max_tracked = lit(_MAX_TRACKED_IDS)
    top_ids = call_function("approx_top_k", col("student_id"), max_tracked, max_tracked)
    return (
        sheets.filter(col("student_id").isNotNull())
        .groupBy("semester")
        .agg(count("*").alias("semester_rows"), top_ids.alias("frequent"))
        .select("*", inline("frequent").alias("student_id", "estimated_rows"))
        .filter(col("estimated_rows") >= col("semester_rows") * share)
        .select("semester", "student_id", "semester_rows", "estimated_rows")
    )
