"""Convert chat logs with tool calls into validated transcripts in canonical JSON.

A log has the columns ``conv_id, turn, role, text``. If tools were used, it also has ``tool_calls``
(an array of ``id, name, arguments``) and ``tool_call_id`` (the call a ``tool`` message responds
to). Arguments are JSON strings in which ``${ID}`` references the result of the call with that id.

Asynchronous tools are logged out of order. In a transcript, each call is a separate message,
immediately followed by its result and placed after the calls it depends on. Calls and results
are hash-joined on their ids, and ordering is resolved using ids alone. No step collects a whole
conversation, so conversations can be arbitrarily long.

Validation errors are reported in ``problems``; no rows are dropped. A null ``conv_id`` is treated
as a regular conversation, null turns sort last, and a null text or role is omitted from the JSON.
Ties within a turn are broken by content hash. Duplicate rows are kept, making their call ids
ambiguous. Texts are not truncated, other columns are ignored, and empty input produces no rows.
"""

from collections.abc import Mapping
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.arrays import let
from marketloom.llm.json_values import Schema, canonical, parse, schema_violations
from marketloom.operators.joins import lookup_join, union_by_name
from marketloom.operators.ordered import (
    has_large_group,
    count_preceding,
    with_window_aggregates,
)
from marketloom.runtime import Generations, materialize

ROLES = ("system", "user", "assistant", "tool")
TOOL_CALLS = "array<struct<id: string, name: string, arguments: string>>"

_REFERENCE_PATTERN = r"\$\{([\w.:-]++)\}"
_LAST_TURN = (1 << 63) - 1


def link_tool_calls(log: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Return ``conv_id, position, turn, kind, call_id, json, problems`` per transcript message.

    ``tool_schemas`` maps tool names to JSON Schemas for their arguments. ``kind`` is ``text``,
    ``call`` or ``result``, and positions are zero-based. Possible problems are ``unknown_role``,
    ``missing_id``, ``ambiguous_id``, ``unanswered``, ``answered_twice``, ``orphan_result``,
    ``unknown_tool``, ``malformed_arguments``, ``unknown_reference``, ``circular_reference`` (on at
    least one call per cycle), and ``PATH: KEYWORD`` for each schema violation. A result that does
    not match exactly one call keeps its position in the log.
    """
    events = _extract_events(log)
    links = _aggregate_by_call_key(materialize(_extract_call_metadata(events)))
    tool_events = lookup_join(
        events.filter("kind != 'text'"), links.hint("shuffle_hash"), "key"
    )
    messages = union_by_name([tool_events, events.filter("kind = 'text'")])

    anchor = F.coalesce("call.place", "place")
    sort_key = F.struct(
        F.coalesce("slot.place", anchor).alias("after"),
        F.zeroifnull("slot.wave").alias("wave"),
        anchor.alias("anchor"),
        (F.col("kind") == "result").alias("answers"),
        "place",
    )
    serialised = messages.select(
        "conv_id",
        "turn",
        "kind",
        "call_id",
        _message_json().alias("json"),
        F.concat(_link_problems(), _argument_problems(tool_schemas)).alias("problems"),
        sort_key.alias("rank"),
    )
    aggregates = {"position": count_preceding()}
    split_groups = has_large_group(events, "conv_id")
    numbered = with_window_aggregates(
        serialised, ["conv_id"], ["rank"], aggregates, split_groups
    )
    return numbered.select(
        "conv_id", "position", "turn", "kind", "call_id", "json", "problems"
    )


def build_transcripts(linked_messages: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate linked messages into ``conv_id, part, n_messages, n_calls, problems, valid, json``.

    The JSON is ``{"messages":[...]}``. Conversations over ``max_messages`` are split into parts.
    """
    part = F.floor(F.col("position") / max_messages).alias("part")
    sorted_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    problems = F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems"))))
    return linked_messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("kind") == "call").alias("n_calls"),
        problems.alias("problems"),
        (F.size(problems) == 0).alias("valid"),
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
        ).alias("json"),
    )


def _extract_events(log: DataFrame) -> DataFrame:
    """Return one row per text, call and result, with its log position ``place`` and join ``key``."""

    def column_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in log.columns else F.lit(None).cast(data_type)

    calls = F.coalesce(column_or_null("tool_calls", TOOL_CALLS), F.array())
    tool_call_id = column_or_null("tool_call_id", "string").cast("string")
    role = F.col("role").cast("string")
    text = F.col("text").cast("string")
    turn = F.col("turn")
    # Step 0 is the message itself, and is skipped if the message contains only tool calls.
    steps = F.sequence((text.isNull() & (F.size(calls) > 0)).cast("int"), F.size(calls))
    parts = F.transform(steps, lambda n: F.struct(n, F.get(calls, n - 1)))
    exploded = log.select(
        "conv_id",
        turn.cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        tool_call_id.alias("answered"),
        F.xxhash64(role, text, calls, tool_call_id).alias("tie"),
        F.inline(parts).alias("step", "made"),
    )
    is_call = F.col("step") > 0
    call_id = F.when(is_call, F.col("made.id")).when(role == "tool", F.col("answered"))
    return exploded.select(
        "conv_id",
        "turn",
        "role",
        F.when(is_call, "call")
        .when(role == "tool", "result")
        .otherwise("text")
        .alias("kind"),
        F.struct(
            F.coalesce(turn, F.lit(_LAST_TURN)).alias("turn"), "tie", "step"
        ).alias("place"),
        F.when(~is_call, text).alias("content"),
        call_id.alias("call_id"),
        _join_key(F.col("conv_id"), call_id).alias("key"),
        "made.name",
        "made.arguments",
    )


def _join_key(conv_id: Column, call_id: Column) -> Column:
    key = F.struct(conv_id.alias("conv_id"), call_id.alias("call_id"))
    return F.when(call_id.isNotNull(), key)


def _extract_call_metadata(events: DataFrame) -> DataFrame:
    """Return calls and results without their text, listing each call's dependencies in ``needs``."""
    dependency_ids = F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(_REFERENCE_PATTERN))
    )
    events_with_id = events.filter(F.isnotnull("call_id"))
    return events_with_id.select(
        "key", "kind", "place", "name", dependency_ids.alias("needs")
    )


def _aggregate_by_call_key(metadata: DataFrame) -> DataFrame:
    """Return call and result counts per ``key``, plus the ``call`` and its slot if it is unique."""
    unique_call = F.when(F.count("*") == 1, F.min(F.struct("place", "name", "needs")))
    calls, results = (
        metadata.filter(F.col("kind") == kind) for kind in ("call", "result")
    )
    calls = calls.groupBy("key").agg(
        F.count("*").alias("n_calls"), unique_call.alias("call")
    )
    results = results.groupBy("key").agg(F.count("*").alias("n_results"))
    links = materialize(calls.join(results.hint("shuffle_hash"), "key", "left"))

    positions = links.filter(F.isnotnull("call")).select("key", "call.place")
    dependencies = links.select(
        "key", "call.place", F.explode("call.needs").alias("needed")
    ).withColumn("needed", _join_key(F.col("key.conv_id"), F.col("needed")))
    dangling_refs = lookup_join(
        dependencies,
        positions.select(F.col("key").alias("needed")),
        "needed",
        "left_anti",
    )
    dangling_flags = dangling_refs.select(
        "key", F.lit(True).alias("dangling")
    ).distinct()
    return links.join(
        _resolve_dependency_order(positions, dependencies), "key", "left"
    ).join(dangling_flags, "key", "left")


def _resolve_dependency_order(
    positions: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Return ``key, slot, circular`` for calls logged no later than one of their dependencies.

    A slot is a sort position ``wave`` steps after ``place``, reached via a dependency ``path``.
    Each iteration propagates updated slots to dependent calls, until every call follows all its
    dependencies. A call that appears on its own path forms a cycle, and that update is skipped.
    An already ordered log takes one iteration, regardless of dependency depth.
    """

    def make_slot(position: Column, iteration: int, path: Column) -> Column:
        return F.struct(
            position.alias("place"), F.lit(iteration).alias("wave"), path.alias("path")
        )

    initial_slot = make_slot(F.col("place"), 0, F.array().cast("array<string>"))
    frontier = positions.withColumn("slot", initial_slot)
    previous = []
    checkpointer = Generations()
    for iteration in count(1):
        upstream = frontier.select(
            F.col("key").alias("needed"), F.col("slot").alias("ahead")
        )
        dependents = lookup_join(dependencies, upstream, "needed", "inner").filter(
            "ahead.place >= place"
        )
        path = F.array_append("ahead.path", F.col("needed.call_id"))
        is_circular = F.array_contains(path, F.col("key.call_id"))
        candidate_slot = F.when(
            ~is_circular, make_slot(F.col("ahead.place"), iteration, path)
        )
        candidates = dependents.select(
            "key", candidate_slot.alias("slot"), is_circular.alias("circular")
        )
        deferred_calls = checkpointer.advance(
            union_by_name([candidates, *previous])
            .groupBy("key")
            .agg(F.max("slot").alias("slot"), F.bool_or("circular").alias("circular"))
        )
        frontier = deferred_calls.filter(F.col("slot.wave") == iteration)
        previous = [deferred_calls]
        if frontier.isEmpty():
            return deferred_calls


def _message_json() -> Column:
    """Serialise a message to JSON with sorted keys. Malformed arguments are kept as a string."""
    raw_arguments = F.col("arguments").cast("variant")
    arguments = F.coalesce(parse(F.col("arguments")), raw_arguments).alias("arguments")
    call = F.struct(arguments, F.col("call_id").alias("id"), "name")
    is_result = F.col("kind") == "result"
    return canonical(
        F.struct(
            "content",
            F.when(is_result, F.col("call.name")).alias("name"),
            "role",
            F.when(is_result, F.col("call_id")).alias("tool_call_id"),
            F.when(F.col("kind") == "call", F.array(call)).alias("tool_calls"),
        )
    )


def _link_problems() -> Column:
    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    checks = {
        "unknown_role": F.isnull("role") | ~F.col("role").isin(*ROLES),
        "missing_id": (is_call | is_result) & F.isnull("call_id"),
        "ambiguous_id": F.col("n_calls") > 1,
        "unanswered": is_call & F.isnull("n_results"),
        "answered_twice": F.col("n_results") > F.col("n_calls"),
        "orphan_result": is_result & F.isnull("n_calls"),
        "unknown_reference": is_call & F.col("dangling"),
        "circular_reference": is_call & F.col("circular"),
    }
    return F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )


def _argument_problems(tool_schemas: Mapping[str, Schema]) -> Column:
    def validate(arguments: Column) -> Column:
        problems = F.when(arguments.isNull(), F.lit(["malformed_arguments"]))
        for name, schema in tool_schemas.items():
            problems = problems.when(
                F.col("name") == name, schema_violations(arguments, schema)
            )
        return problems.otherwise(F.lit(["unknown_tool"]))

    call_problems = F.when(
        F.col("kind") == "call", let(validate, parse(F.col("arguments")))
    )
    return call_problems.otherwise(F.array())
