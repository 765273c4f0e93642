"""Convert tool-use conversations to ordered, validated canonical JSON events, entirely in the JVM.

A conversation is never collected into a single row or task, so its length is unbounded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from fleetprint.llm.json_schema import find_schema_violations
from fleetprint.llm.keys import salted_join
from fleetprint.storage import materialize, materialize_parquet

MESSAGE_SCHEMA = """conv_id bigint, turn bigint, role string, text string, tool_call_id string,
    tool_calls array<struct<
        id: string, name: string, arguments: string, depends_on: array<string>>>"""

# Sort key of an event within its conversation: its turn and message, its index among that
# message's calls, and whether it is the result of that call.
_EVENT_ORDER_COLUMNS = "turn", "message", "step", "is_result"


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Split messages into events, match each tool call to its result, and order the events.

    Events are ordered by turn. Calls within a message are topologically sorted by their
    dependencies, and a result directly follows its call. Invalid events are flagged, not dropped:

    - Calls: ``missing_result``, ``duplicate_call``, ``unknown_tool``, ``invalid_json``,
      ``unknown_dependency`` (no such call in the same or an earlier message), ``dependency_cycle``
      (in or downstream of a cycle; sorted last in its message), and any schema violations.
    - Results: ``orphan_result`` and ``duplicate_result`` (both stay at their own turn), and
      ``result_before_call``.

    If a call ID is reused, the first call is matched to the first result. Duplicate rows are
    removed. Messages in the same turn are ordered by content hash, null turns sort first, and rows
    with a null ``conv_id`` form one conversation. Null call IDs never match, and other nulls are
    serialized as JSON null. Texts may be of any length, extra columns are ignored, and empty input
    produces empty output.

    Args:
        messages: Messages matching ``MESSAGE_SCHEMA``. Rows with the role ``tool`` are results.
        schemas: Mapping from tool name to the JSON Schema of its arguments.

    Returns:
        One row per event: ``conv_id``; zero-based ``position``; the original ``turn``; ``kind``
        (``message``, ``call`` or ``result``); ``call_id``; sorted ``problems``; and ``json``, with
        recursively sorted keys and no whitespace.
    """
    columns = "conv_id", "turn", "role", "text", "tool_call_id", "tool_calls"
    deduped = messages.select(*columns).distinct()
    deduped = materialize_parquet(
        deduped.withColumn("message", xxhash64(to_json(struct(*columns))))
    )

    calls = materialize_parquet(_topologically_sort_calls(deduped))
    results = deduped.filter("role = 'tool'").withColumnRenamed(
        "tool_call_id", "call_id"
    )
    results = results.withColumns({"step": lit(-1), "is_result": lit(True)})
    results = results.withColumn("link", _call_join_key("call_id", "result"))
    links = _build_call_links(calls, results)

    events = (
        _message_events(deduped)
        .unionByName(_call_events(calls, links, schemas))
        .unionByName(_result_events(results, links))
    )
    return _number_events(materialize_parquet(events))


def _call_join_key(id_col: str, side: str) -> Column:
    """Build a join key from the conversation and call IDs. Null call IDs get a non-matching key."""
    null_id_suffix = when(
        col(id_col).isNull(), concat_ws(":", lit(side), "message", "step")
    )
    return to_json(array(col("conv_id").cast("string"), id_col, null_id_suffix))


def _topologically_sort_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with ``step`` as its topological index within its message.

    Runs Kahn's algorithm level by level: each pass emits all calls with no pending dependencies,
    in their original order.
    """

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(
                call["depends_on"], state["waiting"]["id"]
            ).eqNullSafe(True)

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        return struct(
            concat(state["done"], ready).alias("done"),
            F.filter(state["waiting"], is_blocked).alias("waiting"),
        )

    calls = F.filter("tool_calls", lambda call: call.isNotNull())
    initial_state = struct(F.slice(calls, 1, 0).alias("done"), calls.alias("waiting"))
    return (
        messages.filter(size("tool_calls") > 0)
        .select(
            "conv_id",
            "turn",
            "message",
            aggregate(calls, initial_state, emit_ready_calls).alias("sorted"),
        )
        .select(
            "*",
            posexplode(concat("sorted.done", "sorted.waiting")).alias("step", "call"),
        )
        .selectExpr(
            "*", "call.*", "step >= size(sorted.done) AS in_cycle", "false AS is_result"
        )
        .drop("sorted", "call")
        .withColumnRenamed("id", "call_id")
        .withColumn("link", _call_join_key("call_id", "call"))
    )


def _build_call_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Count the calls and results per join key, and find the sort key of the first of each."""

    def aggregate_by_link(events: DataFrame, kind: str) -> DataFrame:
        first_sort_key = F.min(struct(*_EVENT_ORDER_COLUMNS)).alias(f"first_{kind}")
        return events.groupBy("link").agg(
            first_sort_key, count("*").alias(f"n_{kind}s")
        )

    result_stats = aggregate_by_link(results, "result").hint("shuffle_hash")
    return materialize(
        aggregate_by_link(calls, "call").join(result_stats, "link", "full")
    )


def _find_unmet_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``message, step`` of calls whose dependency is missing or only in a later message."""
    deps = calls.select(
        "conv_id", "turn", "message", "step", explode("depends_on").alias("id")
    )
    deps = deps.withColumn("link", _call_join_key("id", "need"))
    dep_links = (
        deps.groupBy("link")
        .count()
        .join(links.select("link", "first_call"), "link", "left")
    )
    first_call_key = struct("first_call.turn", "first_call.message")
    return (
        salted_join(deps, materialize(dep_links), "link", "count", spread_by="message")
        .filter(
            col("first_call").isNull() | (first_call_key > struct("turn", "message"))
        )
        .select("message", "step", lit(True).alias("unmet"))
        .distinct()
    )


def _message_events(messages: DataFrame) -> DataFrame:
    non_tool_messages = messages.filter(~col("role").eqNullSafe("tool")).selectExpr(
        "*", "-1 AS step", "false AS is_result", "string(NULL) AS call_id"
    )
    return _project_events(
        non_tool_messages,
        "message",
        {"content": "text", "role": "role"},
        _build_flag_array({}),
    )


def _call_events(
    calls: DataFrame, links: DataFrame, schemas: Mapping[str, Mapping]
) -> DataFrame:
    linked_calls = (
        salted_join(calls, links, "link", "n_calls", spread_by="message")
        .join(_find_unmet_dependencies(calls, links), ["message", "step"], "left")
        .withColumn("parsed", try_parse_json("arguments"))
    )
    is_first = struct(*_EVENT_ORDER_COLUMNS) == col("first_call")
    flags = {
        "duplicate_call": ~is_first,
        "missing_result": is_first & col("first_result").isNull(),
        "unknown_tool": ~col("name").isin(*schemas).eqNullSafe(True),
        "invalid_json": col("parsed").isNull(),
        "unknown_dependency": col("unmet"),
        "dependency_cycle": col("in_cycle"),
    }
    violations = _build_flag_array({})
    for name, schema in schemas.items():
        tool_violations = find_schema_violations(col("parsed"), schema)
        violations = when(col("name") == name, tool_violations).otherwise(violations)
    fields = {
        "arguments": "parsed",
        "depends_on": "depends_on",
        "id": "call_id",
        "name": "name",
    }
    return _project_events(
        linked_calls, "call", fields, concat(_build_flag_array(flags), violations)
    )


def _result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    sort_key = struct(*_EVENT_ORDER_COLUMNS)
    has_call = col("first_call").isNotNull()
    is_first = sort_key == col("first_result")
    flags = {
        "orphan_result": ~has_call,
        "duplicate_result": ~is_first,
        "result_before_call": col("turn") < col("first_call.turn"),
    }
    after_call_key = col("first_call").withField("is_result", lit(True))
    return _project_events(
        salted_join(results, links, "link", "n_results", spread_by="message"),
        "result",
        {"content": "text", "id": "call_id"},
        _build_flag_array(flags),
        place=when(has_call & is_first, after_call_key).otherwise(sort_key),
    )


def _build_flag_array(conditions: Mapping[str, Column]) -> Column:
    names = (when(condition, name) for name, condition in conditions.items())
    return array_compact(array(*names).cast("array<string>"))


def _project_events(
    df: DataFrame,
    kind: str,
    fields: Mapping[str, str],
    problems: Column,
    place: Column | None = None,
) -> DataFrame:
    json_fields = {key: col(name) for key, name in fields.items()} | {"type": lit(kind)}
    payload = struct(*(json_fields[key].alias(key) for key in sorted(json_fields)))
    return df.select(
        "conv_id",
        (struct(*_EVENT_ORDER_COLUMNS) if place is None else place).alias("place"),
        "turn",
        lit(kind).alias("kind"),
        "call_id",
        sort_array(array_distinct(problems)).alias("problems"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("json"),
    )


def _number_events(events: DataFrame) -> DataFrame:
    """Assign each event its position within its conversation, using balanced range partitions.

    A conversation may span many partitions. The per-conversation window only processes one row
    count per partition.
    """
    sorted_events = materialize_parquet(
        events.repartitionByRange("conv_id", "place")
        .sortWithinPartitions("conv_id", "place")
        .withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    join_key = struct("conv_id", "range").alias("part")
    running_count = F.sum("n").over(Window.partitionBy("conv_id").orderBy("range"))
    offsets = (
        sorted_events.groupBy("conv_id", "range")
        .agg(count("*").alias("n"), F.min("serial").alias("first"))
        .select(join_key, (running_count - col("n") - col("first")).alias("shift"))
    )
    return (
        sorted_events.select("*", join_key)
        .join(offsets, "part")
        .selectExpr(
            "conv_id",
            "serial + shift AS position",
            "turn",
            "kind",
            "call_id",
            "problems",
            "json",
        )
    )
