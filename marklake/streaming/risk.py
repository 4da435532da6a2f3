"""Stream changes in student risk levels as scores are updated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery

from marklake.operators.keyed import BatchKeys, first_per_key, union_all
from marklake.operators.risk import level_changes, risk_timeline
from marklake.operators.scores import PATCH_COLUMNS, non_superseded_scores
from marklake.sources.inputs import read_input_stream
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table
from marklake.streaming.batches import for_each_batch

_STATE_COLUMNS = ("student_id", *PATCH_COLUMNS, "is_deleted")


def stream_risk_changes(
    scores_df: DataFrame,
    input_dir: str,
    changes_table: Table,
    state_table: Table,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a row to ``changes_table`` for each score request that changes a student's risk level.

    Requests must arrive in ``request_id`` order and apply on top of the ``scores_df`` snapshot.
    ``state_table`` holds one row per student whose score has changed since that snapshot, so it
    does not grow with the request log. Each micro-batch reads and upserts only its own students.
    """

    def process_batch(requests_df: DataFrame, batch_tag: str) -> None:
        # State is committed last, so a retry of an uncommitted batch still reads the prior state.
        if state_table.has_batch(batch_tag):
            return
        batch_keys = BatchKeys(requests_df, ["student_id"])
        saved_state_dfs = (
            [batch_keys.within(state_table.read())] if state_table.exists() else []
        )
        null_request_id = lit(None).cast("bigint").alias("request_id")
        snapshot_df = batch_keys.within(non_superseded_scores(scores_df))
        states_df = union_all(
            [
                snapshot_df.select(null_request_id, "score_id", *_STATE_COLUMNS),
                *saved_state_dfs,
            ]
        )
        prior_state_df = first_per_key(
            states_df, ["student_id"], desc("request_id"), desc("score_id")
        )
        timeline_df = checkpoint(risk_timeline(checkpoint(prior_state_df), requests_df))
        changes_table.append(level_changes(timeline_df), batch_tag)
        updated_states_df = union_all(
            [timeline_df.select("request_id", *_STATE_COLUMNS), *saved_state_dfs]
        )
        state_table.upsert(
            batch_keys,
            first_per_key(updated_states_df, ["student_id"], desc("request_id")),
            batch_tag,
        )

    request_stream = read_input_stream(
        scores_df.sparkSession, input_dir, "score_requests"
    )
    return for_each_batch(
        request_stream, checkpoint_dir, process_batch, trigger_interval
    )
