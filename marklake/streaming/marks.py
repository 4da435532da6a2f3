"""Streaming ingestion of mark sheets into the bronze and silver layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marklake.operators.bronze import RECORD_KEY, earlier_versions
from marklake.operators.keyed import BatchKeys
from marklake.operators.validation import invalid_rows, valid_rows
from marklake.plans.lake import (
    Lake,
    hashed_once,
    merge_into_bronze,
    upsert_silver,
    with_submission_id,
)
from marklake.plans.steps import run_concurrently
from marklake.sources.inputs import read_input_stream
from marklake.sources.mark_sheets import read_landing_stream
from marklake.sources.scratch import cached
from marklake.streaming.batches import for_each_batch


def stream_into_bronze(
    lake: Lake,
    landing_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest CSV deliveries from ``landing_dir`` into bronze, and quarantine invalid rows."""

    def process_batch(sheets_df: DataFrame, tag: str) -> None:
        with cached(sheets_df):
            run_concurrently(
                lake.spark,
                lambda: merge_into_bronze(lake, valid_rows(sheets_df), tag),
                lambda: lake.quarantine.append(
                    with_submission_id(invalid_rows(sheets_df)), tag
                ),
            )

    stream_df = read_landing_stream(lake.spark, landing_dir, files_per_batch)
    return for_each_batch(stream_df, checkpoint_dir, process_batch, every)


def stream_into_silver(
    lake: Lake,
    input_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally update silver from submission files that may arrive out of order.

    A late-arriving row can backdate the current version and so restore a superseded one. A known
    version is therefore appended to bronze again if it arrives with an earlier timestamp. Batch
    loads use the same history, so batch and streaming loads never revert each other's corrections.
    """

    def process_batch(submissions_df: DataFrame, tag: str) -> None:
        with hashed_once(valid_rows(submissions_df)) as versions_df:
            affected_keys = BatchKeys(versions_df, RECORD_KEY)
            existing_df = (
                affected_keys.around(lake.bronze.read())
                if lake.bronze.exists()
                else None
            )
            lake.bronze.append(
                earlier_versions(versions_df, existing_df), tag, clustered=True
            )
        upsert_silver(lake, affected_keys)

    stream_df = read_input_stream(lake.spark, input_dir, "submissions", files_per_batch)
    return for_each_batch(stream_df, checkpoint_dir, process_batch, every)
