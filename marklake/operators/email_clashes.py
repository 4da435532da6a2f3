"""Find profile requests that are rejected because the email belongs to another student.

The unique email constraint creates dependencies between students: who owns an email depends on
which earlier requests were rejected. A join rejects requests for an email whose owner has not yet
requested a different one. The remaining conflicts occur within connected components (``circle``) of
students linked by shared emails, and components are independent of each other. Nearly all are tiny
and are replayed sequentially. Those too large for one task are split by arrival order into chunks
(``period``) that are replayed in parallel.
"""

import itertools
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from marklake.functions.conditions import is_true
from marklake.operators.components import connected_components
from marklake.operators.keyed import (
    filter_by_keys,
    join_unique,
    distinct_keys,
    union_all,
)
from marklake.operators.large_groups import (
    get_large_group_threshold,
    split_large_groups,
)
from marklake.operators.ordering import number_rows
from marklake.operators.profile_log import replay_profile_log
from marklake.operators.records import is_stored_row
from marklake.operators.running import last_before
from marklake.operators.shared_emails import build_shared_email_edges
from marklake.sources.scratch import checkpoint

log = logging.getLogger(__name__)

_ENTRY_COLUMNS = ("student_id", "request_id", "email", "action")

# Period size as a multiple of the large-group threshold, regardless of the partition count.
_GROUPS_PER_PERIOD = 10
_MAX_REQUEST_ID = 2**63 - 1


def email_clashes(entries: DataFrame) -> DataFrame:
    """Return ``student_id`` and ``request_id`` for conflicts in ``build_profile_log`` output."""
    flagged = checkpoint(
        _with_definite_conflicts(
            entries.dropna(subset="action").select(*_ENTRY_COLUMNS)
        )
    )
    conflicts = flagged.filter("clashes").select("student_id", "request_id")
    actions = flagged.filter(~col("clashes")).select(*_ENTRY_COLUMNS)
    edges = checkpoint(build_shared_email_edges(actions))
    if edges.isEmpty():
        return conflicts
    components = connected_components(edges).toDF("student_id", "circle")
    candidates = checkpoint(join_unique(actions, components, ["student_id"], "inner"))
    small, large, _ = split_large_groups(candidates, ["circle"])
    conflicts = conflicts.union(
        checkpoint(_replay_groups(small, "circle").drop("circle"))
    )
    return (
        conflicts
        if large is None
        else conflicts.union(_replay_until_converged(large.drop("circle")))
    )


def _with_definite_conflicts(actions: DataFrame) -> DataFrame:
    """Add ``clashes``: the email is stored for another student who has yet to request a change."""
    student_id = col("student_id")
    request_id = col("request_id")
    first_change_id = F.min(when(col("action") == "patch", request_id))
    ownership = (
        actions.dropna(subset="email")
        .groupBy(student_id)
        .agg(
            F.max(when(is_stored_row(), col("email"))).alias("email"),
            coalesce(first_change_id, lit(_MAX_REQUEST_ID)).alias("until"),
        )
        .dropna(subset="email")
    )
    owners = ownership.groupBy("email").agg(
        F.max(struct("until", student_id)).alias("holder")
    )
    is_owned_by_other = (request_id < col("holder.until")) & (
        student_id != col("holder.student_id")
    )
    is_conflict = is_true(col("action").isin("create", "patch") & is_owned_by_other)
    return join_unique(actions, owners, ["email"]).select(
        *_ENTRY_COLUMNS, is_conflict.alias("clashes")
    )


def _replay_groups(actions: DataFrame, group_column: str) -> DataFrame:
    """Replay each group in arrival order to find conflicts, keeping state for one group at a time.

    Entries without a request id initialize the state: an active (``live``) or deleted (``gone``)
    profile with its email, or an email owned by a student outside the group (``held``).
    """

    # Nested so that it is serialized by value and executors do not need this package installed.
    def replay_partition(batches):
        from collections import defaultdict

        current_key = None
        for batch in batches:
            conflict_mask = []
            for key, student_id, _, email, action in zip(*batch.to_pydict().values()):
                if key != current_key:
                    current_key = key
                    is_active = {}
                    email_by_student = {}
                    owners = defaultdict(set)
                other_owner_count = len(owners[email]) - (student_id in owners[email])
                is_conflict = (
                    action in ("create", "patch")
                    and email is not None
                    and other_owner_count > 0
                )
                conflict_mask.append(is_conflict)
                if is_conflict:
                    continue
                if action in ("live", "gone", "create") and student_id not in is_active:
                    is_active[student_id], email_by_student[student_id] = (
                        action != "gone",
                        email,
                    )
                    owners[email].add(student_id)
                elif (
                    action == "patch"
                    and is_active.get(student_id)
                    and email is not None
                ):
                    owners[email_by_student[student_id]].remove(student_id)
                    owners[email].add(student_id)
                    email_by_student[student_id] = email
                elif action == "delete" and student_id in is_active:
                    is_active[student_id] = False
                elif action == "held":
                    owners[email].add("outsider")
            yield batch.select([group_column, "student_id", "request_id"]).filter(
                conflict_mask
            )

    return (
        actions.select(group_column, *_ENTRY_COLUMNS)
        .repartition(group_column)
        .sortWithinPartitions(group_column, "request_id")
        .mapInArrow(
            replay_partition,
            f"{group_column} bigint, student_id bigint, request_id bigint",
        )
    )


def _replay_until_converged(actions: DataFrame) -> DataFrame:
    """Find conflicts in components of any size by fixed-point iteration.

    Each period is replayed from the initial state implied by the previous estimate, and again only
    if that state changes. A period is correct once all earlier ones are, so each iteration finalizes
    at least one more. Convergence usually takes a few iterations, because rejections rarely cascade
    into later periods.
    """
    rows_per_period = _GROUPS_PER_PERIOD * get_large_group_threshold(
        actions.sparkSession
    )
    numbered, _ = number_rows(actions.filter(~is_stored_row()), ["request_id"], "place")
    requests = numbered.select(
        *_ENTRY_COLUMNS, ceil(col("place") / rows_per_period).alias("period")
    )
    entries = union_all([requests, actions.filter(is_stored_row())])
    states = checkpoint(_initial_period_states(entries, None))
    conflicts = checkpoint(_replay_groups(union_all([requests, states]), "period"))
    for iteration in itertools.count(1):
        previous_states = states
        states = checkpoint(_initial_period_states(entries, conflicts.drop("period")))
        stale_periods = distinct_keys(
            previous_states.exceptAll(states).union(states.exceptAll(previous_states)),
            ["period"],
        )
        if stale_periods.isEmpty():
            log.info(
                "settled the large circles of shared addresses in %d passes", iteration
            )
            return conflicts.drop("period")
        recomputed = _replay_groups(
            filter_by_keys(union_all([requests, states]), stale_periods), "period"
        )
        conflicts = checkpoint(
            join_unique(conflicts, stale_periods, ["period"], "anti").union(recomputed)
        )


def _initial_period_states(
    entries: DataFrame, conflicts: DataFrame | None
) -> DataFrame:
    """Build each period's initial state for ``_replay_groups``, given the assumed ``conflicts``."""
    action = col("action")
    email = col("email")
    period = col("period")
    row_exists = col("finds_row")
    active_row_exists = col("finds_live_row")
    is_allowed = ((action == "create") & ~row_exists) | (
        (action == "patch") & active_row_exists
    )
    assigned_email = when(is_stored_row() | (is_allowed & ~col("clashes")), email)
    history = replay_profile_log(entries, conflicts).with_columns(taken=assigned_email)
    history = history.scan(
        held=last_before(col("taken")), last_period=last_before(period)
    )
    history = checkpoint(history.rows)

    previous_email = col("held").alias("email")
    state = when(active_row_exists, "live").otherwise("gone").alias("action")
    first_in_period = history.filter(
        row_exists & ~period.eqNullSafe(col("last_period"))
    )
    initial_profiles = first_in_period.select(
        period, "student_id", previous_email, state
    )

    # A rejected request adds no owner, but its period still needs to know who owns that email.
    is_assigned = isnotnull("taken")
    claims = history.select(period, email, is_assigned.cast("int").alias("gained"))
    releases = history.filter(is_assigned).select(
        period, previous_email, lit(-1).alias("gained")
    )
    return union_all(
        [
            initial_profiles,
            _externally_held_emails(claims.union(releases), initial_profiles),
        ]
    )


def _externally_held_emails(
    ownership_changes: DataFrame, initial_profiles: DataFrame
) -> DataFrame:
    """Return the emails owned at the start of each period by students outside that period."""
    per_period = (
        union_all([ownership_changes, initial_profiles])
        .dropna(subset="email")
        .groupBy("email", "period")
        .agg(F.sum("gained").alias("gained"), count("student_id").alias("insiders"))
    )
    # Each email has one row per period here. Stored rows have a null period, so they sort first.
    email_window = Window.partitionBy("email").orderBy("period")
    owner_count = F.sum("gained").over(
        email_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_period.withColumn("holders", owner_count)
        .filter(col("holders") > col("insiders"))
        .select("period", "email", lit("held").alias("action"))
    )
