"""Tests for tool call linking and validation. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, parse_json

from fleetprint.llm.json_schema import find_schema_violations
from fleetprint.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls
from fleetprint.sources.tables import create_local_df
from tests.llm.support import assert_runs_in_the_jvm, with_clashing_columns
from tests.support import collect_sorted_rows

SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": "string", "minLength": 1, "maxLength": 3, "pattern": "^[a-zé]*$"},
        "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "tags": {"type": "array", "items": {"enum": ["a", 1, True]}},
        "more": {"type": "object", "additionalProperties": {"type": "boolean"}},
    },
}


def make_tool_call(call_id, *depends_on, tool="find", arguments='{"q": "x"}'):
    return {
        "id": call_id,
        "name": tool,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_message(turn, *calls, conv=1, role="assistant", text="text"):
    return conv, turn, role, text, None, list(calls)


def make_tool_response(turn, call_id, conv=1, text="done"):
    return conv, turn, "tool", text, call_id, None


def link(spark, rows, schemas=None):
    messages_df = with_clashing_columns(create_local_df(spark, rows, MESSAGE_SCHEMA))
    events_df = link_tool_calls(
        messages_df, {"find": SCHEMA} if schemas is None else schemas
    )
    assert_runs_in_the_jvm(events_df)
    return sorted(
        events_df.collect(), key=lambda event: (event.conv_id or 0, event.position)
    )


def test_validates_each_schema_keyword(spark):
    cases = {
        '{"q": "é", "n": 2.0, "tags": ["a", 1, true], "more": {"x": false}}': [],
        '{"q": "a", "n": null, "tags": []}': [],
        "[1]": ["$: type"],
        '{"x": 1}': ["$.q: required", "$: additionalProperties"],
        '{"q": null}': ["$.q: type"],
        '{"q": ""}': ["$.q: minLength"],
        '{"q": "ABCD"}': ["$.q: maxLength", "$.q: pattern"],
        '{"q": "a", "n": "5"}': ["$.n: type"],
        '{"q": "a", "n": 0.5}': ["$.n: type", "$.n: minimum"],
        '{"q": "a", "n": 1e3}': ["$.n: maximum"],
        '{"q": "a", "tags": ["1", null]}': ["$.tags[]: enum"] * 2,
        '{"q": "a", "tags": "a", "more": {"x": 1}}': ["$.tags: type", "$.more.*: type"],
    }
    texts_df = create_local_df(spark, zip(cases), "text string")
    assert (
        dict(
            collect_sorted_rows(
                texts_df.select(
                    "text", find_schema_violations(parse_json("text"), SCHEMA)
                )
            )
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(col("x"), {"oneOf": []})


def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for turn in range(0, 400, 2):
        conv, call_ids = max(turn % 5, 2), [
            f"{turn}-{k}" for k in range(rng.randint(1, 7))
        ]
        for k, call_id in enumerate(call_ids):
            dependencies[call_id] = rng.sample(call_ids[:k], rng.randint(0, k))
        rng.shuffle(call_ids)
        rows.append(
            make_message(
                turn,
                *(
                    make_tool_call(call_id, *dependencies[call_id])
                    for call_id in call_ids
                ),
                conv=conv,
            )
        )
        rows += [make_tool_response(turn + 1, call_id, conv) for call_id in call_ids]
    rng.shuffle(rows)

    events = link(spark, rows)
    assert len(events) == 200 + 2 * len(dependencies)
    assert not any(event.problems for event in events)
    positions = {(event.kind, event.call_id): event.position for event in events}
    for call_id, dependency_ids in dependencies.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dependency_id] < positions["call", call_id]
            for dependency_id in dependency_ids
        )
    for conv in (2, 3, 4):
        conv_events = [event for event in events if event.conv_id == conv]
        assert [event.position for event in conv_events] == list(
            range(len(conv_events))
        )
        assert [event.turn // 2 for event in conv_events] == sorted(
            event.turn // 2 for event in conv_events
        )


def test_json_is_canonical(spark):
    arguments = '{ "tags" : [1, "a"],\n"q": "\\u00e9", "more": {"z": true, "b": false}, "n": 3.0}'
    events = link(
        spark,
        [
            make_message(0, make_tool_call("a", arguments=arguments), text='a "b"\n'),
            make_tool_response(1, "a"),
        ],
    )
    canonical_options = {
        "sort_keys": True,
        "separators": (",", ":"),
        "ensure_ascii": False,
    }
    parsed = json.loads(arguments) | {"n": 3}
    expected = [
        {"type": "message", "role": "assistant", "content": 'a "b"\n'},
        {
            "type": "call",
            "id": "a",
            "name": "find",
            "depends_on": [],
            "arguments": parsed,
        },
        {"type": "result", "id": "a", "content": "done"},
    ]
    assert [event.json for event in events] == [
        json.dumps(payload, **canonical_options) for payload in expected
    ]


def test_flags_invalid_events_without_dropping_them(spark):
    rows = [
        make_message(
            0,
            make_tool_call("c", "b"),
            make_tool_call("b", "a"),
            make_tool_call("a", "b"),
            make_tool_call("d", "e", tool="other"),
        ),
        *(make_tool_response(1, call_id) for call_id in "abc"),
        make_tool_response(2, "e"),
        make_message(
            3,
            make_tool_call("e", "d", arguments='{"q": '),
            make_tool_call("a", arguments="{}"),
        ),
        make_tool_response(4, "a"),
        make_tool_response(5, "z"),
        make_tool_response(0, "d", conv=2),
    ]
    assert [
        (event.kind, event.call_id, event.problems) for event in link(spark, rows)
    ] == [
        ("message", None, []),
        ("call", "d", ["missing_result", "unknown_dependency", "unknown_tool"]),
        *(
            event
            for call_id in "cba"
            for event in [
                ("call", call_id, ["dependency_cycle"]),
                ("result", call_id, []),
            ]
        ),
        ("message", None, []),
        ("call", "e", ["invalid_json"]),
        ("result", "e", ["result_before_call"]),
        ("call", "a", ["$.q: required", "duplicate_call"]),
        ("result", "a", ["duplicate_result"]),
        ("result", "z", ["orphan_result"]),
        ("result", "d", ["orphan_result"]),
    ]


def test_handles_edge_case_rows(spark):
    all_null_call = dict.fromkeys(make_tool_call("a"))
    rows = [
        (None,) * 6,
        (None,) * 6,
        make_message(0, text=""),
        make_message(0, text="x" * 1_000_000),
    ]
    rows += [
        make_message(None, None, all_null_call, role=None),
        make_tool_response(1, None, text=None),
    ]
    events = link(spark, rows)
    assert events == link(spark, rows[::-1])
    assert [event[:4] for event in events] == [
        (None, 0, None, "message"),
        (1, 0, None, "message"),
        (1, 1, None, "call"),
        (1, 2, 0, "message"),
        (1, 3, 0, "message"),
        (1, 4, 1, "result"),
    ]
    assert events[0].json == '{"content":null,"role":null,"type":"message"}'
    assert events[2].problems == ["invalid_json", "missing_result", "unknown_tool"]
    assert events[5].problems == ["orphan_result"]


def test_handles_empty_table_without_tool_schemas(spark):
    assert link(spark, [], schemas={}) == []
