"""Tests for chat linking, ordering, validation and serialisation. Chats and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit, parse_json

from marklake.llm.chat import TOOL_CALLS_SCHEMA, format_chats
from marklake.llm.json_schema import conforms_to_schema
from tests.llm.corpora import get_executed_plan, uses_python_udf, table

PLAIN_MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGE_SCHEMA = (
    f"{PLAIN_MESSAGE_SCHEMA}, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
)
TOOLS = {
    "any": {},
    "weather": {"properties": {"city": {"type": "string"}}, "required": ["city"]},
}


def make_tool_call_message(turn, *calls):
    return turn, "assistant", "", list(calls), None


def make_tool_response(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


def format_conversations(spark, conversations):
    rows = [
        (conv_id, *message)
        for conv_id, messages in enumerate(conversations)
        for message in messages
    ]
    return format_chats(table(spark, MESSAGE_SCHEMA, rows), TOOLS)


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    non_canonical_json = '{ "unit": {"b": [1, null], "a": 2.50},\n"city": "${c1}" }'
    chat = [
        make_tool_response(2, "c2", "mild"),
        (0, "user", 'Weather "here"? 😀\n', None, None),
        make_tool_call_message(
            1, ("c2", "weather", non_canonical_json), ("c1", "any", None)
        ),
        make_tool_response(3, "c1", "Vornby"),
    ]
    result_df = format_conversations(spark, [chat * 2])
    (row,) = result_df.collect()
    expected_entries = [
        {"role": "user", "content": 'Weather "here"? 😀\n'},
        {"role": "assistant", "content": ""},
        {"role": "tool_call", "id": "c1", "name": "any", "arguments": {}},
        {"role": "tool", "id": "c1", "content": "Vornby"},
        {
            "role": "tool_call",
            "id": "c2",
            "name": "weather",
            "arguments": json.loads(non_canonical_json),
        },
        {"role": "tool", "id": "c2", "content": "mild"},
    ]
    canonical_json = json.dumps(
        expected_entries, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert tuple(row) == (0, 0, 2, 2, 2, "", True, canonical_json)
    assert "HashJoin" in get_executed_plan(result_df) and not uses_python_udf(result_df)


def test_random_dependencies_are_sorted_topologically(spark):
    rng, conversations = random.Random(8), []
    for _ in range(20):
        dependencies = [
            rng.sample(range(call_index), min(call_index, 2))
            for call_index in range(12)
        ]
        calls = [
            (str(n), "any", json.dumps([f"${{{dep}}}" for dep in dependencies[n]]))
            for n in range(12)
        ]
        conversations.append([make_tool_call_message(0, *rng.sample(calls, 12))])
    for row in format_conversations(spark, conversations).collect():
        resolved_refs = set()
        for call in json.loads(row.chat_json)[1:]:
            assert resolved_refs.issuperset(call["arguments"])
            resolved_refs.add(f"${{{call['id']}}}")
        assert len(resolved_refs) == 12


def test_reports_every_validation_error_without_dropping_messages(spark):
    def make_call_with_response(tool_name, arguments):
        return [
            make_tool_call_message(1, ("a", tool_name, arguments)),
            make_tool_response(2, "a"),
        ]

    later_messages = [
        make_tool_call_message(3, ("b", "any", '["${a}"]')),
        make_tool_response(4, "b"),
    ]
    cases = {
        "": [*make_call_with_response("any", "{}"), *later_messages],
        "circular_dependency": make_call_with_response("any", '["${a}"]'),
        "duplicate_call_id": [
            *make_call_with_response("any", "{}"),
            make_tool_call_message(3, ("a", "any", "1")),
        ],
        "duplicate_result": [
            *make_call_with_response("any", "{}"),
            make_tool_response(3, "a", "again"),
        ],
        "invalid_arguments": make_call_with_response("weather", '{"city": 7}'),
        "malformed_arguments": make_call_with_response("weather", '{"city": '),
        "orphan_result": [make_tool_response(1, "a")],
        "orphan_result,unanswered_call": [
            make_tool_call_message(1, (None, "any", "{}")),
            make_tool_response(2, None),
        ],
        "unanswered_call,unknown_tool": [make_tool_call_message(1, None)],
        "unknown_dependency": [
            *make_call_with_response("any", '["${b}"]'),
            *later_messages,
        ],
        "unknown_role": [(None, None, None, [], None)],
    }
    rows = sorted(format_conversations(spark, cases.values()).collect())
    assert [row.problems for row in rows] == list(cases)
    expected_sizes = [
        sum(1 + len(message[3] or []) for message in chat) for chat in cases.values()
    ]
    assert [len(json.loads(row.chat_json)) for row in rows] == expected_sizes


def test_schema_keywords(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 5},
            "mode": {"enum": ["1", True]},
            "tags": {
                "maxItems": 2,
                "items": {"type": "string", "pattern": "^a", "maxLength": 2},
            },
        },
    }
    valid = [
        {"n": 2.0},
        {"n": None, "tags": 3},
        {"n": 5, "mode": True, "tags": ["a", "ab"]},
    ]
    invalid = [
        [],
        None,
        {},
        {"n": "2"},
        {"n": 2.5},
        {"n": 0},
        {"n": True},
        {"n": 1, "other": None},
    ]
    invalid += [{"n": 1, "tags": tags} for tags in (["b"], ["abc"], [None], ["a"] * 3)]
    invalid += [{"n": 1, "mode": 1}]
    values_df = table(
        spark, "at int, json string", enumerate(map(json.dumps, valid + invalid))
    )
    validation_results = sorted(
        values_df.select("at", conforms_to_schema(parse_json("json"), schema)).collect()
    )
    assert [row[1] for row in validation_results] == [True] * len(valid) + [
        False
    ] * len(invalid)
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(col("value"), {"oneOf": []})


def test_oversized_conversations_are_split_without_data_loss(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(25)]
    rows += [(None, None, "user", str(index)) for index in range(13)]
    rows += [(2, 0, "user", "long " * 400_000), (2, 0, "user", "a tie")]
    messages_df = table(spark, PLAIN_MESSAGE_SCHEMA, rows).withColumns(
        dict.fromkeys(["place", "count"], lit(0))
    )
    result = format_chats(
        messages_df, {}, turns_per_row=10, messages_per_row=12
    ).collect()
    chunks = sorted(
        (row.conv_id or 0, row.first_turn or 0, row.n_messages) for row in result
    )
    assert chunks == [*[(0, 0, 1)] * 13, (1, 0, 10), (1, 10, 10), (1, 20, 5), (2, 0, 2)]
    texts = [entry["content"] for row in result for entry in json.loads(row.chat_json)]
    assert sorted(texts) == sorted(row[3] for row in rows)
    assert format_chats(messages_df.limit(0), TOOLS).collect() == []


def test_splits_by_size_and_reports_conversation_errors_on_every_row(spark):
    rows = [(1, 700 * turn, "user", "hello", None, None) for turn in range(2)] * 2
    rows += [
        (1, *make_tool_call_message(5000, ("a", "any", "{}"))),
        (1, *make_tool_response(9000, "a")),
    ]
    rows += [(2, 700 * turn, "user", "hello", None, None) for turn in range(1, 7)]
    rows += [
        (2, 0, "narrator", "hello", None, None),
        (2, *make_tool_response(9000, "lost")),
    ]
    result = sorted(
        format_chats(
            table(spark, MESSAGE_SCHEMA, rows), TOOLS, turns_per_row=3
        ).collect()
    )
    chunks = [
        (row.conv_id, row.first_turn, row.n_messages, row.n_results) for row in result
    ]
    assert chunks == [(1, 0, 3, 1), (2, 0, 3, 0), (2, 2100, 3, 0), (2, 4200, 1, 1)]
    validation_results = [(row.problems, row.valid) for row in result]
    assert validation_results == [
        ("", True),
        *[("orphan_result,unknown_role", False)] * 3,
    ]
