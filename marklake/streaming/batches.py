"""Exactly-once writes from a stream to multiple tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marklake.sources.inputs import create_local_df


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and an idempotency tag.

    After a failure, Spark replays the unfinished batch with the same tag. Tables skip tags that
    they have already committed, so only the missing writes are applied.
    """
    spark = stream_df.sparkSession

    def process_with_tag(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable adaptive query execution, which handles skewed keys. The union
        # rebinds the batch to the caller's session, where it is enabled.
        df = create_local_df(spark, [], batch_df.schema).union(batch_df)
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses a tag.
        process_batch(
            df,
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )

    writer = stream_df.writeStream.foreachBatch(process_with_tag).outputMode(
        output_mode
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
