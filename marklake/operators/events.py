"""Parse notification events logged as JSON payloads.

``parse_events`` normalizes every event to one schema: the fields shared by all its notifications,
and an ``entries`` array with one element per recipient. The text of a bulk event is therefore stored
once, not once per recipient, until ``explode_notifications`` expands it.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    hour,
    isnull,
    length,
    lit,
    posexplode,
    size,
    struct,
    timestamp_add,
    transform,
    when,
)

from marklake.functions import messages
from marklake.functions.conditions import first_match, is_true, too_long
from marklake.functions.json_values import (
    as_identifier,
    as_list,
    as_number_text,
    as_string,
    is_absent,
    parse_object_array,
    with_json_fields,
    quote_json_numbers,
)
from marklake.schemas import NOTIFICATION_LENGTHS, REQUEST_CHANNELS

EVENT_KINDS = ("send", "bulk", "score_posted", "at_risk")


def parse_events(events: DataFrame, kinds: Sequence[str] = EVENT_KINDS) -> DataFrame:
    """Parse each event's message and add its ``outcome`` and notification count (``sent``).

    Events whose kind is not in ``kinds`` are ``unsupported``. Any validation error marks the whole
    event ``rejected``. Both get a ``reason`` and keep their ``payload``. Store or checkpoint the
    result before filtering it, or Spark re-parses the payload for every field the filter uses.
    """
    kind, reason = col("kind"), col("reason")
    decoders = {
        name: decode
        for event_kind in kinds
        for name, decode in _PAYLOAD_SPECS[event_kind].fields.items()
    }
    fields = {name: decode(col("raw")[name]) for name, decode in decoders.items()}
    message = first_match(
        (kind == event_kind, _PAYLOAD_SPECS[event_kind].message())
        for event_kind in kinds
    )
    is_supported = kind.isin(*kinds)
    is_accepted = reason.isNull()
    outcome = first_match(
        [(is_accepted, "accepted"), (is_supported, "rejected")], "unsupported"
    )
    return (
        with_json_fields(events, col("payload"), decoders, "raw")
        .withColumns(fields)
        .select(
            *events.columns, isnull("raw").alias("malformed"), message.alias("message")
        )
        .select(*events.columns, "malformed", "message.*")
        .withColumn(
            "reason",
            when(is_supported, _rejection_reason()).otherwise("unsupported kind"),
        )
        .withColumns(
            {
                "outcome": outcome,
                "sent": when(is_accepted, size("entries")).otherwise(0).cast("bigint"),
                "payload": when(~is_accepted, col("payload")),
            }
        )
        .drop("malformed", "mistyped_address")
    )


def explode_notifications(parsed_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode accepted events into one notification per entry, with a zero-based ``entry_no``.

    ``extra_columns`` lists additional event columns to include in the output.
    """
    return (
        parsed_events.filter(col("outcome") == "accepted")
        .select("*", posexplode("entries").alias("entry_no", "entry"))
        .select(
            "event_id",
            "entry_no",
            "entry.recipient_id",
            "recipient_email",
            "channel",
            "event_type",
            coalesce("entry.title", "title").alias("title"),
            coalesce("entry.body", "body").alias("body"),
            *extra_columns,
        )
    )


def get_rejected_events(parsed_events: DataFrame) -> DataFrame:
    """Return rejected and unsupported events as logged, with their outcome and reason."""
    rejected = parsed_events.filter(col("outcome") != "accepted")
    return rejected.select(
        "event_id", "kind", "occurred_at", "payload", "outcome", "reason"
    )


def count_outcomes(parsed_events: DataFrame) -> DataFrame:
    """Count events and the notifications they produce by kind, outcome and reason."""
    return parsed_events.groupBy("kind", "outcome", "reason").agg(
        count("*").alias("call_count"), F.sum("sent").alias("sent")
    )


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count total and malformed events per hour and kind in a deduplicated table or stream."""
    # Avoid a time window, whose type would require a watermark on streaming input.
    event_time = col("occurred_at")
    hour_start = timestamp_add(
        "HOUR", hour(event_time), event_time.cast("date").cast("timestamp_ntz")
    )
    malformed_count = count_if(isnull("raw"))
    return (
        with_json_fields(events, col("payload"), (), "raw")
        .groupBy(hour_start.alias("hour_start"), "kind")
        .agg(count("*").alias("event_count"), malformed_count.alias("malformed_count"))
    )


def _rejection_reason() -> Column:
    """Return the rejection reason for an event of a supported kind, or null if it is valid."""
    shared_fields = ("recipient_email", "event_type", "title")
    max_id_length = NOTIFICATION_LENGTHS["recipient_id"]
    all_ids_present = is_true(
        forall("entries", lambda entry: entry.recipient_id.isNotNull())
    )
    any_id_too_long = exists(
        "entries", lambda entry: length(entry.recipient_id) > max_id_length
    )
    is_content_missing = isnull("event_type") | isnull("title") | isnull("body")
    return (
        when(col("malformed"), "payload is not a JSON object")
        .when(~all_ids_present, "missing or mistyped recipient")
        .when(is_content_missing, "missing or mistyped field")
        .when(col("mistyped_address"), "mistyped address")
        .when(~is_true(col("channel").isin(*REQUEST_CHANNELS)), "unknown channel")
        .when(any_id_too_long, "recipient too long")
        .when(
            too_long({name: NOTIFICATION_LENGTHS[name] for name in shared_fields}),
            "field too long",
        )
    )


def _as_channel(value: Column) -> Column:
    return when(is_absent(value), "in_app").otherwise(as_string(value))


def _as_strings(value: Column) -> Column:
    return transform(as_list(value), as_string)


def _parse_students(payload: Column) -> Column:
    def decode(student: Column) -> Column:
        level = student.risk_level
        total = student.total_score
        return struct(
            as_identifier(student.student_id).alias("id"),
            coalesce(level.cast("string"), lit("MEDIUM")).alias("level"),
            coalesce(as_number_text(total), total.cast("string"), lit("?")).alias(
                "total"
            ),
        )

    fields = ("student_id", "risk_level", "total_score")
    quoted_payload = quote_json_numbers(payload, "student_id")
    return transform(parse_object_array(quoted_payload, "students", fields), decode)


def _recipient_struct(
    recipient: Column, title: Column | None = None, body: Column | None = None
) -> Column:
    """Build a recipient entry, optionally overriding the event's title and body."""
    fields = {"recipient_id": recipient, "title": title, "body": body}
    return struct(
        *(lit(value).cast("string").alias(name) for name, value in fields.items())
    )


def _message_struct(
    entries: Column, address: str | None = None, **overrides: Column
) -> Column:
    """Build an event's message struct. Content fields not in ``overrides`` come from the payload."""
    email = col(address) if address else lit(None).cast("string")
    has_invalid_type = (
        email.isNull() & ~is_absent(col("raw")[address]) if address else lit(False)
    )
    return struct(
        entries.alias("entries"),
        email.alias("recipient_email"),
        has_invalid_type.alias("mistyped_address"),
        *(
            overrides[name].alias(name) if name in overrides else name
            for name in _CONTENT_DECODERS
        ),
    )


def _single_message() -> Column:
    return _message_struct(
        array(_recipient_struct(col("recipient_id"))), address="recipient_email"
    )


def _bulk_message() -> Column:
    return _message_struct(
        transform("recipient_ids", lambda recipient: _recipient_struct(recipient))
    )


def _score_posted_message() -> Column:
    student_id = col("student_id")
    pass_fail = col("pass_fail")
    values = {"student": student_id, "grade": col("grade"), "total": col("total_score")}
    return _message_struct(
        array(_recipient_struct(student_id)),
        address="student_email",
        channel=when(col("student_email") != "", "email").otherwise("in_app"),
        event_type=lit("score_posted"),
        title=messages.render_result(messages.RESULT_TITLE, pass_fail, **values),
        body=messages.render_result(messages.RESULT_BODY, pass_fail, **values),
    )


def _alert_message() -> Column:
    def build_alert_entry(student: Column) -> Column:
        values = {"student": student.id, "level": student.level, "total": student.total}
        title = messages.render(messages.ALERT_TITLE, **values)
        return _recipient_struct(
            student.id, title, messages.render(messages.ALERT_BODY, **values)
        )

    return _message_struct(
        transform(_parse_students(col("payload")), build_alert_entry),
        channel=lit("in_app"),
        event_type=lit("at_risk_alert"),
        title=lit(""),
        body=lit(""),
    )


class _PayloadSpec(NamedTuple):
    """The payload schema for one event kind.

    Each of its ``fields`` is decoded once into a column of the same name, which is null if the
    field has the wrong type. The ``message`` is then built from those columns.
    """

    fields: Mapping[str, Callable[[Column], Column]]
    message: Callable[[], Column]


_CONTENT_DECODERS = {
    "channel": _as_channel,
    "event_type": as_string,
    "title": as_string,
    "body": as_string,
}
_PAYLOAD_SPECS = {
    "send": _PayloadSpec(
        {"recipient_id": as_string, "recipient_email": as_string, **_CONTENT_DECODERS},
        _single_message,
    ),
    "bulk": _PayloadSpec(
        {"recipient_ids": _as_strings, **_CONTENT_DECODERS}, _bulk_message
    ),
    "score_posted": _PayloadSpec(
        {
            "student_id": as_string,
            "student_email": as_string,
            "total_score": as_number_text,
            "grade": as_string,
            "pass_fail": as_string,
        },
        _score_posted_message,
    ),
    "at_risk": _PayloadSpec({}, _alert_message),
}
