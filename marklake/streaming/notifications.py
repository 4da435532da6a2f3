"""Streaming jobs that send notifications and count notification events.

Duplicate events may arrive at any time, so there is no watermark and late data is never dropped.
Seen event IDs are kept in Spark's state store, where each micro-batch looks up only its own IDs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from marklake.operators.events import count_hourly_events
from marklake.operators.keyed import BatchKeys
from marklake.plans.notifications import Outbox, write_to_outbox
from marklake.sources.inputs import read_input_stream
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table
from marklake.streaming.batches import for_each_batch

# Salt buckets for the first deduplication pass, since a heavily duplicated event can cause skew.
_NUM_BUCKETS = 1024


def read_call_stream(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None,
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Stream events deduplicated by ``event_id``, optionally filtered to ``kinds``."""
    events_df = read_input_stream(spark, input_dir, "notify_events", files_per_batch)
    filtered_df = events_df.filter(col("kind").isin(*kinds)) if kinds else events_df
    salt = pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(_NUM_BUCKETS)
    )
    partially_deduped_df = filtered_df.withColumn("lane", salt).dropDuplicates(
        ["event_id", "lane"]
    )
    return partially_deduped_df.drop("lane").dropDuplicates(["event_id"])


def stream_notifications(
    outbox: Outbox,
    input_dir: str,
    checkpoint_dir: str,
    kinds: Sequence[str] = ("score_posted", "at_risk"),
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Write notifications to the outbox once per ``event_id``, however late duplicates arrive."""

    def process_batch(events_df: DataFrame, tag: str) -> None:
        write_to_outbox(outbox, events_df, kinds, batch_tag=tag)

    stream_df = read_call_stream(outbox.spark, input_dir, files_per_batch, kinds)
    return for_each_batch(stream_df, checkpoint_dir, process_batch, every)


def stream_event_counts(
    counts_table: Table,
    input_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain the number of distinct events per hour and kind in ``counts_table``."""

    def process_batch(updates_df: DataFrame, tag: str) -> None:
        updates_df = checkpoint(updates_df)
        counts_table.upsert(
            BatchKeys(updates_df, ["hour_start", "kind"]),
            updates_df.hint("rebalance"),
            tag,
        )

    hourly_counts_df = count_hourly_events(
        read_call_stream(counts_table.spark, input_dir, files_per_batch)
    )
    return for_each_batch(
        hourly_counts_df, checkpoint_dir, process_batch, every, output_mode="update"
    )
