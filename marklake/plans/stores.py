"""Jobs that apply request logs to the profile and score stores.

Each job writes to the store, appends rejected requests to its quarantine table with the rejection
reason, and returns every request with its outcome.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marklake.operators import profiles, records, scores
from marklake.operators.grading import hundred_point_grades
from marklake.operators.keyed import union_all
from marklake.plans.steps import run_concurrently, report_outcomes
from marklake.schemas import STORE_SCHEMAS
from marklake.sources.inputs import create_local_df
from marklake.sources.scratch import checkpoint
from marklake.sources.tables import Table

# Maps each store to the input table that holds its requests.
REQUEST_LOGS = {"students": "student_requests", "scores": "score_requests"}

_ROW_IDS = {"students": "student_id", "scores": "score_id"}


class Store:
    """A ``students``, ``scores`` or ``notifications`` table under ``root``, with its quarantine.

    Until the first write, reads return the ``initial`` rows (empty by default). Every write uses
    the same columns and, for scores, recomputes the grades. The table follows the naming convention
    of the input tables, so the built-in queries can also read from ``root``.

    To make a job idempotent, pass a ``batch_tag`` that identifies its input. A retry then reuses
    the outcomes of the first attempt and skips the writes that were already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        initial: DataFrame | None = None,
        batch_tag: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.name = name
        self.batch_tag = batch_tag
        self.table = Table(spark, f"{root}/{name}.parquet")
        self.quarantine = Table(spark, f"{root}/{name}_quarantine")
        self._no_rows = create_local_df(spark, [], STORE_SCHEMAS[name])
        self._initial = self._no_rows if initial is None else initial

    def read(self) -> DataFrame:
        """Return the current rows, including soft-deleted ones."""
        return self.table.read() if self.table.exists() else self._initial

    def settle(self, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``resolve`` to the current rows and materialize the result.

        A retry with the same batch tag returns the result of the first attempt.
        """
        if not self.batch_tag:
            return checkpoint(resolve(self.read()))
        outcomes = Table(
            self.spark, f"{self.root}/{self.name}_outcomes/{self.batch_tag}"
        )
        if not outcomes.has_batch(self.batch_tag):
            outcomes.replace(resolve(self.read()), self.batch_tag)
        return outcomes.read()

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Select exactly the store's columns, fill missing ones with null, and regrade scores."""
        aligned = union_all([self._no_rows, df]).select(*self._no_rows.columns)
        return hundred_point_grades(aligned) if self.name == "scores" else aligned

    def replace(self, df: DataFrame, step: str = "change") -> None:
        """Overwrite all rows. A job with multiple writes must give each a distinct ``step``."""
        self.table.replace(self.as_stored(df), self._tag(step))

    def append(self, df: DataFrame, step: str = "change") -> None:
        """Append rows to the store."""
        new_rows = df if self.table.exists() else union_all([self._initial, df])
        self.table.append(self.as_stored(new_rows), self._tag(step))

    def refuse(self, requests: DataFrame) -> None:
        """Append rejected requests, with their rejection reasons, to the quarantine table."""
        self.quarantine.append(requests, self.batch_tag)

    def _tag(self, step: str) -> str | None:
        return self.batch_tag and f"{self.batch_tag}.{step}"


class Stores(NamedTuple):
    """The three stores under one root."""

    students: Store
    scores: Store
    notifications: Store

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        batch_tag: str | None = None,
        **initial: DataFrame,
    ) -> Self:
        """Open the stores under ``root``. ``initial`` maps store names to their initial rows."""
        return cls(
            *(Store(spark, root, n, initial.get(n), batch_tag) for n in cls._fields)
        )

    def read(self) -> list[DataFrame]:
        """Return the current rows of each store."""
        return [store.read() for store in self]


class ChangeResult(NamedTuple):
    """A job's requests with their outcomes, and the count per outcome."""

    settled: DataFrame
    counts: dict[str, int]


def replay_scores(
    store: Store, requests: DataFrame, now: datetime | None = None
) -> ChangeResult:
    """Apply creates, patches and deletes in arrival order, independent of batch boundaries.

    Active rows superseded by a later row are ignored, but are retained with ``is_superseded`` set.
    """
    resolved = store.settle(lambda existing: scores.settle_requests(existing, requests))
    updated = scores.apply_requests(scores.flag_superseded(store.read()), resolved, now)
    return _commit(store, requests, resolved, lambda: store.replace(updated))


def insert_scores(
    store: Store,
    creates: DataFrame,
    now: datetime | None = None,
    students: DataFrame | None = None,
) -> ChangeResult:
    """Append a graded score for each student who has no current score.

    If ``students`` is given, name, age and gender come from the profile instead of the request.
    """
    resolved = store.settle(lambda existing: scores.resolve_creates(existing, creates))
    new_scores = scores.created_scores(resolved, now)
    if students is not None:
        new_scores = scores.with_profile_details(new_scores, students)
    return _commit(store, creates, resolved, lambda: store.append(new_scores))


def patch_scores(
    store: Store, patches: DataFrame, now: datetime | None = None
) -> ChangeResult:
    """Apply patches to current scores and recompute their grades."""
    resolved = store.settle(lambda existing: scores.resolve_patches(existing, patches))
    updated = scores.apply_requests(store.read(), resolved, now)
    return _commit(store, patches, resolved, lambda: store.replace(updated))


def replay_students(
    store: Store, requests: DataFrame, now: datetime | None = None
) -> ChangeResult:
    """Apply creates, patches and deletes in arrival order, enforcing unique IDs and emails."""
    resolved = store.settle(
        lambda existing: profiles.resolve_requests(existing, requests)
    )
    updated = profiles.apply_requests(store.read(), resolved, now)
    return _commit(store, requests, resolved, lambda: store.replace(updated))


def insert_students(
    store: Store, creates: DataFrame, now: datetime | None = None
) -> ChangeResult:
    """Append the profiles whose ID and email are not already in use."""
    resolved = store.settle(
        lambda existing: profiles.resolve_requests(existing, creates)
    )
    new_profiles = profiles.created_profiles(resolved, now)
    return _commit(store, creates, resolved, lambda: store.append(new_profiles))


def soft_delete(
    store: Store, deletes: DataFrame, now: datetime | None = None
) -> ChangeResult:
    """Soft-delete one of the student's active rows per request, in the profile or score store."""
    id_column = _ROW_IDS[store.name]
    resolved = store.settle(
        lambda existing: records.resolve_deletes(existing, deletes, id_column)
    )
    updated = records.apply_soft_deletes(store.read(), resolved, id_column, now)
    return _commit(store, deletes, resolved, lambda: store.replace(updated))


def _commit(
    store: Store,
    requests: DataFrame,
    resolved: DataFrame,
    write_store: Callable[[], None],
) -> ChangeResult:
    rejected = resolved.filter(~records.outcome_is(*records.SUCCESS_OUTCOMES)).select(
        *requests.columns, col("outcome").alias("reason")
    )
    _, _, counts = run_concurrently(
        store.spark,
        write_store,
        lambda: store.refuse(rejected),
        lambda: report_outcomes(f"requests to {store.name}", resolved),
    )
    return ChangeResult(resolved, counts)
