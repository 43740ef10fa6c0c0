"""Tests for tool call linking, ordering, validation and serialization."""

import json
import random

import pytest

from marketloom.llm.tool_calls import TOOL_CALLS, link_tool_calls, build_transcripts
from marketloom.runtime import materialize
from tests.comparing import assert_rows_equal, rows
from tests.llm.building import with_conflicting_columns

# All chat turns in this file are synthetic test data.
TOOLS = {"add": {"type": "object", "required": ["terms"]}}
LONG_TEXT = "é" * 500_000


def make_message(turn, role, text):
    return turn, role, text, None, None


def make_tool_call_message(turn, *calls, text=None):
    return turn, "assistant", text, list(calls), None


def make_tool_result(turn, call_id):
    return turn, "tool", f"result of {call_id}", None, call_id


def add(call_id, *dep_ids):
    return (
        call_id,
        "add",
        json.dumps({"terms": [f"${{{dep_id}}}" for dep_id in dep_ids], "exact": 1.0}),
    )


CONVERSATIONS = {
    1: [
        make_message(0, "user", "Sum up"),
        make_tool_result(1, "a"),
        make_tool_call_message(2, add("c", "b", "a"), add("b", "a"), text="On it"),
        make_tool_call_message(3, add("a")),
        make_tool_result(4, "c"),
        make_message(5, "assistant", "Done"),
        make_tool_result(6, "b"),
    ],
    2: [
        make_tool_call_message(
            0,
            add("a", "nobody"),
            ("b", "add", "{"),
            ("c", "add", "{}"),
            ("d", None, "{}"),
        ),
        *[make_tool_result(1, call_id) for call_id in "abcdd"],
        make_tool_call_message(2, add("e"), add(None), None),
        make_tool_result(3, "z"),
    ],
    3: [
        make_tool_call_message(0, add("a", "b"), add("b", "a"), add("c", "c")),
        *[make_tool_result(1, x) for x in "abc"],
    ],
    4: [
        make_tool_call_message(0, add("a")),
        make_tool_call_message(0, add("a")),
        make_tool_result(1, "a"),
    ],
    None: [
        make_message(None, "user", LONG_TEXT),
        make_message(0, None, None),
        *[make_message(1, "user", "")] * 2,
    ],
}


def log(spark, conversations):
    schema = (
        f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS}"
    )
    records = [
        (conv_id, *row)
        for conv_id, messages in conversations.items()
        for row in messages
    ]
    return spark.createDataFrame(records, f"{schema}, tool_call_id string").coalesce(2)


@pytest.fixture(scope="module")
def linked(spark):
    df = with_conflicting_columns(
        log(spark, CONVERSATIONS), "kind", "key", "json", "name", "position"
    )
    return materialize(link_tool_calls(df, TOOLS))


def collect_conversation(linked_df, conv_id, *columns):
    return rows(
        linked_df.filter(linked_df.conv_id.eqNullSafe(conv_id))
        .sort("position")
        .select(*columns)
    )


def test_calls_follow_dependencies_and_results_follow_calls(linked):
    tool_steps = [(kind, call_id) for call_id in "abc" for kind in ("call", "result")]
    assert collect_conversation(linked, 1, "kind", "call_id") == [
        *[("text", None)] * 2,
        *tool_steps,
        ("text", None),
    ]


def test_transcript_is_canonical_json(linked):
    row = build_transcripts(linked).filter("conv_id = 1").first()
    parsed = json.loads(row.json)
    assert row[:-1] == (1, 0, 9, 3, [], True)
    assert row.json == json.dumps(parsed, sort_keys=True, separators=(",", ":"))
    call = {"id": "a", "name": "add", "arguments": {"exact": 1, "terms": []}}
    assert parsed["messages"][1:4] == [
        {"role": "assistant", "content": "On it"},
        {"role": "assistant", "tool_calls": [call]},
        {"role": "tool", "name": "add", "tool_call_id": "a", "content": "result of a"},
    ]


def test_reports_validation_errors_without_dropping_rows(linked):
    assert collect_conversation(linked, 2, "call_id", "problems") == [
        *[("a", ["unknown_reference"]), ("a", [])],
        *[("b", ["malformed_arguments"]), ("b", [])],
        *[("c", ["$.terms: required"]), ("c", [])],
        *[("d", ["answered_twice", "unknown_tool"]), *[("d", ["answered_twice"])] * 2],
        ("e", ["unanswered"]),
        (None, ["missing_id", "unanswered"]),
        (None, ["missing_id", "unanswered", "malformed_arguments"]),
        ("z", ["orphan_result"]),
    ]


def test_reports_every_dependency_cycle(linked):
    circular_df = linked.filter("array_contains(problems, 'circular_reference')")
    assert_rows_equal(circular_df.select("conv_id", "call_id"), [(3, "b"), (3, "c")])


def test_handles_duplicate_rows_nulls_and_long_texts(linked):
    assert collect_conversation(linked, 4, "problems") == [(["ambiguous_id"],)] * 3
    assert collect_conversation(linked, None, "json", "problems") == [
        ("{}", ["unknown_role"]),
        *[('{"content":"","role":"user"}', [])] * 2,
        (f'{{"content":"{LONG_TEXT}","role":"user"}}', []),
    ]


def test_large_shuffled_conversation_is_ordered_and_split_into_parts(
    spark, as_on_a_cluster
):
    rng = random.Random(8)
    dependencies = {
        str(n): rng.sample(range(n // 40 * 40), 2 * (n >= 40)) for n in range(160)
    }
    messages = [
        make_tool_call_message(rng.randrange(99), add(call_id, *dep_ids))
        for call_id, dep_ids in dependencies.items()
    ]
    messages += [
        make_tool_result(rng.randrange(99), call_id) for call_id in dependencies
    ]
    linked_df = link_tool_calls(log(spark, {1: messages}), TOOLS)
    positions = {(row.kind, row.call_id): row.position for row in linked_df.collect()}
    assert sorted(positions.values()) == list(range(320))
    for call_id, dep_ids in dependencies.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", str(dep_id)] < positions["call", call_id]
            for dep_id in dep_ids
        )
    parts_df = build_transcripts(linked_df, max_messages=200).select(
        "part", "n_messages", "valid"
    )
    assert_rows_equal(parts_df, [(0, 200, True), (1, 120, True)])


def test_handles_empty_log_without_tool_columns(spark):
    empty_df = log(spark, {}).drop("tool_calls", "tool_call_id")
    assert build_transcripts(link_tool_calls(empty_df, {})).isEmpty()
