"""Serialise conversations with tool calls to canonical JSON.

Calls and results are hash-joined on conversation ID and call ID. The calls in each message are
topologically sorted by their dependencies, and each call is followed by its result. Arguments are
validated against the tool's schema. Everything is implemented with native DataFrame operations.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from marklake.functions.conditions import first_match, is_true
from marklake.llm.columns import (
    let,
    null_to_empty,
    positions,
    build_struct,
    with_struct_fields,
    with_lookup,
)
from marklake.llm.json_schema import conforms_to_schema
from marklake.operators.keyed import (
    broadcast_if_small,
    filter_by_keys,
    join_unique,
    union_all,
)
from marklake.operators.running import ordered_groups, sum_before
from marklake.sources.scratch import checkpoint

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string>>"
ROLES = ("system", "user", "assistant", "tool")

# Arguments reference another call's result by its ID, e.g. {"city": "${call_1}"}.
_CALL_REFERENCE_PATTERN = r"\$\{([\w-]+)\}"
_CALL_JOIN_KEYS = ["conv_id", "call_id"]


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Mapping[str, Any]],
    *,
    turns_per_row: int = 1000,
    messages_per_row: int = 10_000,
) -> DataFrame:
    """Return one row per conversation with ``chat_json``, counts, ``problems`` and ``valid``.

    ``messages`` requires ``conv_id``, ``turn``, ``role`` and ``text``. ``tool_calls`` (id, name,
    JSON arguments) and ``tool_call_id`` (for role ``tool``) are optional. Other columns are
    ignored. ``tools`` maps each tool name to the JSON Schema of its arguments.

    The output is a compact JSON array of entries with sorted keys. Invalid entries are retained:
    orphan and duplicate results stay at their original turn, malformed JSON arguments are kept as
    a string, and ``problems`` lists the validation errors. Null text is treated as empty, and null
    IDs and turns sort first. Identical rows are deduplicated; ties within a turn are broken by hash.

    To bound row size, conversations are split into chunks of ``turns_per_row`` turns, one per row.
    Chunking uses the turn count rather than turn numbers, and skips counting turns that contain
    only tool results. A chunk with more than ``messages_per_row`` messages is split into one row
    per message. The JSON and counts are per row; ``problems`` and ``valid`` are per conversation.
    """
    standardised = _standardise_messages(messages)
    entries = _build_linked_entries(standardised, tools)
    may_split = col("count") > min(turns_per_row, messages_per_row)
    long_conv_ids = checkpoint(
        standardised.groupBy("conv_id").count().filter(may_split).select("conv_id")
    )
    n_long_convs = long_conv_ids.count()
    if not n_long_convs:
        return _serialise_entries(entries.groupBy("conv_id"))

    long_convs = filter_by_keys(
        standardised, broadcast_if_small(long_conv_ids, n_long_convs)
    )
    chunks = checkpoint(_assign_chunks(long_convs, turns_per_row, messages_per_row))
    chunked = entries.withColumn("turn", col("place.turn"))
    chunked = join_unique(
        chunked, broadcast_if_small(chunks, chunks.count()), ["conv_id", "turn"]
    )
    split_key = when(col("crowded"), xxhash64("place.turn", "place.message"))
    serialised = _serialise_entries(chunked.groupBy("conv_id", "part", split_key))
    errors = checkpoint(
        _build_linked_entries(long_convs, tools)
        .select("conv_id", explode("faults").alias("fault"))
        .groupBy("conv_id")
        .agg(_format_errors(collect_set("fault")).alias("problems"))
    )

    def validation_columns(conv_errors: Column) -> dict[str, Column]:
        problems = coalesce(conv_errors["problems"], "problems")
        return {"problems": problems, "valid": problems == ""}

    return with_lookup(
        serialised,
        col("conv_id"),
        broadcast_if_small(errors, n_long_convs),
        validation_columns,
    )


def _assign_chunks(
    messages: DataFrame, turns_per_row: int, messages_per_row: int
) -> DataFrame:
    """Assign each (``conv_id``, ``turn``) a chunk, ``part``; ``crowded`` flags oversized chunks."""
    has_non_tool_message = F.max((~_is_tool_result()).cast("int")).alias("spoken")
    # Count within buckets of turn numbers first, so no single task processes a whole conversation.
    bucket_keys = ["conv_id", "stretch"]
    chunk_keys = ["conv_id", "part"]
    turns = checkpoint(
        messages.groupBy("conv_id", "turn")
        .agg(count_distinct("message").alias("messages"), has_non_tool_message)
        .withColumn("stretch", floor(col("turn") / turns_per_row))
    )
    bucket_totals = turns.groupBy(bucket_keys).agg(F.sum("spoken").alias("total"))
    buckets = ordered_groups(bucket_totals, ["conv_id"], ["stretch"])
    offsets = buckets.scan(earlier=sum_before(col("total"))).rows
    turn_rank = col("earlier") + F.sum("spoken").over(
        Window.partitionBy(bucket_keys).orderBy("turn")
    )
    chunked = join_unique(turns, offsets, bucket_keys).withColumn(
        "part", floor(greatest(turn_rank - 1, lit(0)) / turns_per_row)
    )
    size_flags = chunked.groupBy(chunk_keys).agg(
        (F.sum("messages") > messages_per_row).alias("crowded")
    )
    return join_unique(chunked.select(*chunk_keys, "turn"), size_flags, chunk_keys)


def _is_tool_result() -> Column:
    return col("role").eqNullSafe("tool")


def _build_linked_entries(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return all messages, calls and results with ``place``, ``kind``, ``json`` and ``faults``."""
    calls = _explode_tool_calls(messages, tools)
    results = messages.filter(_is_tool_result()).withColumn("place", _place())
    links = checkpoint(
        union_all(
            df.dropna(subset="call_id").select(
                *_CALL_JOIN_KEYS, col("place").alias(name)
            )
            for name, df in (("first_call", calls), ("first_result", results))
        )
        .groupBy(_CALL_JOIN_KEYS)
        .agg(*(F.min(name).alias(name) for name in ("first_call", "first_result")))
    ).hint("shuffle_hash")
    references = calls.select("conv_id", "place", explode("outside").alias("call_id"))
    return union_all(
        [
            _build_message_entries(messages.filter(~_is_tool_result())),
            _build_call_entries(join_unique(calls, links, _CALL_JOIN_KEYS)),
            _build_result_entries(join_unique(results, links, _CALL_JOIN_KEYS)),
            _find_reference_errors(join_unique(references, links, _CALL_JOIN_KEYS)),
        ]
    )


def _standardise_messages(messages: DataFrame) -> DataFrame:
    def column_or_null(name: str, data_type: str) -> Column:
        return col(name) if name in messages.columns else lit(None).cast(data_type)

    standardised = messages.select(
        "conv_id",
        "turn",
        "role",
        null_to_empty("text").alias("text"),
        column_or_null("tool_calls", TOOL_CALLS_SCHEMA).alias("calls"),
        column_or_null("tool_call_id", "string").alias("call_id"),
    )
    return standardised.withColumn(
        "message", xxhash64("role", "text", "calls", "call_id")
    )


def _place(level: Column | int = 0, position: Column | int = 0) -> Column:
    """Build an entry's sort key. A message has level 0, so it sorts before its calls."""
    call_order = {"level": lit(level), "position": lit(position)}
    return build_struct(turn=col("turn"), message=col("message"), **call_order)


def _explode_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return one row per call: sort key, JSON, errors and external dependencies (``outside``)."""
    exploded = messages.filter(size("calls") > 0).select(
        "conv_id",
        "turn",
        "message",
        size("calls").alias("count"),
        inline(_assign_topological_levels()),
    )
    arguments = coalesce("call.arguments", lit("{}"))
    parsed = with_struct_fields(
        exploded, build_struct(parsed=try_parse_json(arguments))
    )
    name = col("call.name")
    parsed_args = col("parsed")
    schema_checks = [
        (name == tool, conforms_to_schema(parsed_args, schema))
        for tool, schema in tools.items()
    ]
    entry = build_struct(
        arguments=coalesce(parsed_args, arguments.cast("variant")),
        id=col("call.id"),
        name=name,
        role=lit("tool_call"),
    )
    return parsed.select(
        "conv_id",
        col("call.id").alias("call_id"),
        _place(coalesce("level", col("count") + 1), col("position")).alias("place"),
        to_json(entry).alias("json"),
        "outside",
        _validation_errors(
            circular_dependency=col("level").isNull(),
            invalid_arguments=~first_match(
                [(parsed_args.isNull(), True), *schema_checks]
            ),
            malformed_arguments=parsed_args.isNull(),
            unknown_tool=~is_true(name.isin(list(tools))),
        ).alias("faults"),
    )


def _assign_topological_levels() -> Column:
    """Assign each call in a message a topological ``level``, null if in or downstream of a cycle.

    Uses Kahn's algorithm: iteration n assigns level n to calls with no pending dependencies.
    """
    calls = col("calls")

    def init_node(call: Column, position: Column) -> Column:
        deps = regexp_extract_all(
            null_to_empty(call["arguments"]), lit(_CALL_REFERENCE_PATTERN)
        )
        level = lit(None).cast("int")
        external_deps = array_except(deps, calls["id"])
        return build_struct(
            call=call, position=position, uses=deps, outside=external_deps, level=level
        )

    def assign_next_level(nodes: Column, level: Column) -> Column:
        def update_ready_nodes(pending_ids: Column) -> Column:
            def update_node(node: Column) -> Column:
                is_ready = node["level"].isNull() & ~arrays_overlap(
                    node["uses"], pending_ids
                )
                return when(is_ready, node.withField("level", level)).otherwise(node)

            return transform(nodes, update_node)

        pending = F.filter(nodes, lambda node: node["level"].isNull())
        return when(
            size(pending) > 0,
            let(array_compact(pending["call"]["id"]), update_ready_nodes),
        ).otherwise(nodes)

    return aggregate(
        positions(size(calls)), transform(calls, init_node), assign_next_level
    )


def _validation_errors(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _select_entries(
    df: DataFrame, kind: str, sort_key: Column, json: Column, errors: Column
) -> DataFrame:
    fields = {"place": sort_key, "kind": lit(kind), "json": json, "faults": errors}
    return df.select("conv_id", *(value.alias(name) for name, value in fields.items()))


def _build_message_entries(messages: DataFrame) -> DataFrame:
    json = to_json(build_struct(content=col("text"), role=col("role")))
    errors = _validation_errors(unknown_role=~is_true(col("role").isin(*ROLES)))
    return _select_entries(messages, "message", _place(), json, errors)


def _build_call_entries(calls: DataFrame) -> DataFrame:
    errors = _validation_errors(
        duplicate_call_id=col("place") != col("first_call"),
        unanswered_call=col("first_result").isNull(),
    )
    return _select_entries(
        calls, "call", col("place"), col("json"), concat("faults", errors)
    )


def _build_result_entries(results: DataFrame) -> DataFrame:
    """Build result entries. A call's first result shares its sort key and follows it by ``kind``."""
    is_orphan = col("first_call").isNull()
    is_duplicate = col("place") != col("first_result")
    sort_key = when(is_orphan | is_duplicate, col("place")).otherwise(col("first_call"))
    json = to_json(
        build_struct(content=col("text"), id=col("call_id"), role=col("role"))
    )
    errors = _validation_errors(duplicate_result=is_duplicate, orphan_result=is_orphan)
    return _select_entries(results, "result", sort_key, json, errors)


def _find_reference_errors(references: DataFrame) -> DataFrame:
    """Return errors for cross-message references that do not resolve to an earlier call."""
    unresolved = references.filter(~is_true(col("first_call") < col("place")))
    errors = array(lit("unknown_dependency"))
    return _select_entries(
        unresolved, "fault", col("place"), lit(None).cast("string"), errors
    )


def _format_errors(errors: Column) -> Column:
    return array_join(sort_array(array_distinct(errors)), ",")


def _serialise_entries(grouped: GroupedData) -> DataFrame:
    entries = col("entries")
    sorted_entries = sort_array(collect_set(struct("place", "kind", "json", "faults")))
    problems = _format_errors(flatten(entries["faults"]))

    def count_entries(kind: str) -> Column:
        matching = F.filter(entries["kind"], lambda entry_kind: entry_kind == kind)
        return size(matching).cast("bigint").alias(f"n_{kind}s")

    return grouped.agg(sorted_entries.alias("entries")).select(
        "conv_id",
        entries[0]["place"]["turn"].alias("first_turn"),
        *map(count_entries, ("message", "call", "result")),
        problems.alias("problems"),
        (problems == "").alias("valid"),
        concat(lit("["), array_join(entries["json"], ","), lit("]")).alias("chat_json"),
    )
