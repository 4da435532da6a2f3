"""Backfill a streaming job's tables by replaying archived rows.

The archive is split into batches that together contain every row exactly once, unchanged. The job
stops after each batch and resumes from its checkpoint for the next, so a long backfill can be
paused and needs no cluster between batches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lpad, rand
from pyspark.sql.streaming import StreamingQuery

from marklake.sources.filesystem import DATA_FILE_GLOB, FileSystem

DEFAULT_NUM_BATCHES = 3


@dataclass(frozen=True)
class BackfillFeed:
    """A staging directory and the stream input directory its files move to, in name order."""

    root: str

    @property
    def waiting(self) -> str:
        """The staging directory, which the job does not read."""
        return f"{self.root}/waiting"

    @property
    def inbox(self) -> str:
        """The input directory that the job monitors."""
        return f"{self.root}/inbox"


def stage_unordered_batches(
    df: DataFrame, root: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> BackfillFeed:
    """Stage all rows in random batches of similar size, for a job that accepts any order."""
    return _write_batches(df, floor(rand(seed=0) * num_batches), root)


def stage_ordered_batches(
    df: DataFrame, key: str, root: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> BackfillFeed:
    """Stage all rows in batches, range-partitioned by a non-null integer ``key``."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).fillna(0).first()
    normalized_key = (col(key) - float(min_key)) / float(max_key - min_key + 1)
    return _write_batches(df, floor(normalized_key * num_batches), root)


def backfill(
    spark: SparkSession,
    feeds: Sequence[BackfillFeed],
    start_job: Callable[[], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Move each feed's staged files to its input directory in batches, running the job for each."""
    fs = FileSystem(spark, feeds[0].root)
    staged_files = {feed: fs.children(feed.waiting, DATA_FILE_GLOB) for feed in feeds}
    for i in range(num_batches):
        for feed, names in staged_files.items():
            fs.make_folder(feed.inbox)
            for name in names[
                len(names) * i // num_batches : len(names) * (i + 1) // num_batches
            ]:
                fs.move(f"{feed.waiting}/{name}", f"{feed.inbox}/{name}")
        start_job().awaitTermination()


def _write_batches(df: DataFrame, batch_index: Column, root: str) -> BackfillFeed:
    """Write one ``wave`` partition per batch, in a single scan and without a shuffle."""
    feed = BackfillFeed(root)
    df.withColumn("wave", lpad(batch_index, 4, "0")).write.partitionBy("wave").parquet(
        feed.waiting
    )
    if not FileSystem(df.sparkSession, root).children(feed.waiting, DATA_FILE_GLOB):
        # An empty archive still gets one batch, so that the job creates its tables.
        df.write.parquet(f"{feed.waiting}/wave=0000")
    return feed
