"""Entry points that run the lake's pipeline stages in order and record each run in the run log.

A run stops at the first failure and is logged before the exception is raised. The tables of
unfinished stages keep their existing rows. To recover from any failure, retry the same run.
"""

import json
import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, from_json

from marklake.functions.clock import as_utc
from marklake.operators.validation import valid_rows
from marklake.plans.lake import (
    Lake,
    audit_layers,
    merge_into_bronze,
    merge_staging,
    refresh_gold,
    refresh_silver,
    stage_sheets,
)
from marklake.schemas import to_ddl
from marklake.sources.inputs import create_local_df
from marklake.sources.mark_sheets import read_landing_folder, read_sheets

log = logging.getLogger(__name__)

# Stages to execute for each run mode.
RUN_MODES = {
    "full": ("ingest", "bronze", "silver", "gold"),
    "ingest_only": ("ingest",),
    "bronze_only": ("ingest", "bronze"),
    "silver_only": ("silver",),
    "gold_only": ("gold",),
}

STAGES_SCHEMA = (
    "array<struct<stage string, status string, duration_s double, error string>>"
)

# Maps each row count column in the run log to the layer that is counted after the run.
ROW_COUNTS = {
    "staging_rows": "staging",
    "bronze_rows": "bronze",
    "silver_rows": "silver",
    "gold_rows": "student_summary",
}
_RUN_LOG_SCHEMA = (
    "run_id string, status string, semester string, source_path string, run_mode string, "
    "total_duration double, stages string, run_timestamp timestamp_ntz, "
    + to_ddl(dict.fromkeys(ROW_COUNTS, "bigint"))
)


@dataclass(frozen=True)
class StageResult:
    """Status, duration and error message of one pipeline stage."""

    stage: str
    status: str
    duration_s: float
    error: str | None


@dataclass
class Run:
    """Parameters of one pipeline run and the results of the stages it reached."""

    run_id: str
    source_path: str | None
    semester: str | None
    run_mode: str
    started_at: datetime
    stages: list[StageResult] = field(default_factory=list)

    @property
    def status(self) -> str:
        """``FAILED`` if a stage failed, else ``SUCCESS``."""
        return self.stages[-1].status if self.stages else "SUCCESS"


class LoadFailedError(RuntimeError):
    """Raised when a stage fails or is stopped before it starts. The run is already logged."""

    def __init__(self, run: Run):
        failed = run.stages[-1]
        super().__init__(
            f"run {run.run_id} failed at stage {failed.stage}: {failed.error}"
        )
        self.run = run


def run_load(
    lake: Lake,
    source_path: str,
    semester: str | None = None,
    run_mode: str = "full",
    *,
    run_id: str | None = None,
    now: datetime | None = None,
    stop_before: Callable[[str], bool] | None = None,
) -> Run:
    """Load mark-sheet CSV files into the lake.

    If ``semester`` is given, ``source_path`` is a single delivery, loaded as of ``now``. Otherwise
    it is a landing folder where each delivery provides its own semester and timestamp. A mode that
    is not in ``RUN_MODES`` runs no stages. ``stop_before`` is called with each stage name and can
    abort the run before that stage, for example when a maintenance window begins.
    """
    run = Run(run_id or uuid.uuid4().hex, source_path, semester, run_mode, as_utc(now))

    def ingest() -> None:
        if semester is None:
            stage_sheets(lake, read_landing_folder(lake.spark, source_path))
        else:
            stage_sheets(
                lake, read_sheets(lake.spark, source_path, semester, run.started_at)
            )

    stages = {
        "ingest": ingest,
        "bronze": partial(merge_staging, lake),
        **_refresh_stages(lake, run),
    }
    if run_mode not in RUN_MODES:
        log.warning(
            "run %s has the unknown mode %r and does nothing", run.run_id, run_mode
        )
    selected_stages = {name: stages[name] for name in RUN_MODES.get(run_mode, ())}
    return _execute(lake, run, selected_stages, stop_before)


def load_rows(
    lake: Lake,
    sheets: DataFrame,
    *,
    run_id: str | None = None,
    now: datetime | None = None,
    stop_before: Callable[[str], bool] | None = None,
) -> Run:
    """Load rows that are already typed. Works like ``run_load`` but skips staging."""
    run = Run(run_id or uuid.uuid4().hex, None, None, "typed_rows", as_utc(now))
    merge = partial(merge_into_bronze, lake, valid_rows(sheets))
    return _execute(
        lake, run, {"bronze": merge, **_refresh_stages(lake, run)}, stop_before
    )


def run_history(lake: Lake) -> DataFrame:
    """Return the run log, with each run's completed stages listed in ``stages_done``."""
    stages = from_json("stages", STAGES_SCHEMA)
    successful_stages = F.filter(stages, lambda stage: stage.status == "SUCCESS")
    run_log = lake.run_log
    runs = (
        run_log.read()
        if run_log.exists()
        else create_local_df(lake.spark, [], _RUN_LOG_SCHEMA)
    )
    return runs.withColumn("stages_done", array_join(successful_stages.stage, ","))


def _refresh_stages(lake: Lake, run: Run) -> dict[str, Callable[[], object]]:
    return {
        "silver": partial(refresh_silver, lake, run.started_at),
        "gold": partial(refresh_gold, lake, run.started_at),
    }


def _execute(
    lake: Lake,
    run: Run,
    stages: Mapping[str, Callable[[], object]],
    stop_before: Callable[[str], bool] | None,
) -> Run:
    run_start = time.monotonic()
    for name, stage in stages.items():
        stage_start = time.monotonic()
        try:
            if stop_before and stop_before(name):
                raise InterruptedError("stopped on request")
            stage()
        except Exception as error:
            run.stages.append(
                StageResult(name, "FAILED", _seconds_since(stage_start), str(error))
            )
            _log_run(lake, run, _seconds_since(run_start))
            raise LoadFailedError(run) from error
        run.stages.append(
            StageResult(name, "SUCCESS", _seconds_since(stage_start), None)
        )
    _log_run(lake, run, _seconds_since(run_start))
    return run


def _log_run(lake: Lake, run: Run, duration_s: float) -> None:
    layer_counts = dict(
        audit_layers(lake, ROW_COUNTS.values()).drop("written").collect()
    )
    entry = {
        "run_id": run.run_id,
        "status": run.status,
        "semester": run.semester,
        "source_path": run.source_path,
        "run_mode": run.run_mode,
        "total_duration": duration_s,
        "stages": json.dumps([asdict(stage) for stage in run.stages]),
        "run_timestamp": run.started_at,
        **{column: layer_counts[layer] for column, layer in ROW_COUNTS.items()},
    }
    lake.run_log.append(create_local_df(lake.spark, [entry], _RUN_LOG_SCHEMA))
    log.info("run %s ended with %s after %.1f s", run.run_id, run.status, duration_s)


def _seconds_since(start_time: float) -> float:
    return round(time.monotonic() - start_time, 3)
