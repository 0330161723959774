"""All chat turns and tool calls are synthetic."""

import json
import random

import pytest

from quayside.llm.chat import (
    format_across_tasks,
    format_conversations,
    format_within_tasks,
    parse_steps,
)
from quayside.llm.json_values import (
    to_canonical_json,
    check_schema,
    parse_json_object,
    find_violations,
)
from tests.tables import assert_rows, collect_tuples

LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer", "minimum": 0}},
        "required": ["n"],
    }
}


def call(call_id, *dependencies, **overrides):
    return {
        "id": call_id,
        "name": "add",
        "arguments": {"n": 1},
        "depends_on": dependencies,
    } | overrides


def make_tool_call_turn(*calls):
    return "assistant", json.dumps({"tool_calls": calls})


def result(call_id, content="ok"):
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def test_orders_calls_by_dependency_and_results_after_calls(table):
    nested_call = {
        "id": "a",
        "function": {"name": "add", "arguments": '{ "z": "\\u00e9", "n": 2.0 }'},
    }
    turns = [
        result("b", [1]),
        ("user", "¿Sum?"),
        make_tool_call_turn(call("b", "a"), nested_call),
        ("user", "Well?"),
        result("a"),
    ]
    formatted_df = format_conversations(
        table([(1, turn, *row) for turn, row in enumerate(turns)], LOG_SCHEMA), TOOLS
    )
    expected_steps = [
        '{"content":"¿Sum?","role":"user"}',
        '{"content":"","role":"assistant"}',
        '{"arguments":{"n":2,"z":"é"},"depends_on":[],"id":"a","name":"add","role":"tool_call"}',
        '{"content":"ok","id":"a","role":"tool_result"}',
        '{"arguments":{"n":1},"depends_on":["a"],"id":"b","name":"add","role":"tool_call"}',
        '{"content":[1],"id":"b","role":"tool_result"}',
        '{"content":"Well?","role":"user"}',
    ]
    assert_rows(
        formatted_df,
        [(1, [0], 7, 2, 2, [], True, f'{{"messages":[{",".join(expected_steps)}]}}')],
    )


@pytest.mark.parametrize("formatter", [format_conversations, format_across_tasks])
def test_reports_validation_errors_without_dropping_steps(table, join_plan, formatter):
    cases = [
        (
            [],
            6,
            [
                make_tool_call_turn(call("a")),
                make_tool_call_turn(call("b", "a")),
                result("a"),
                result("b"),
            ],
        ),
        (
            ["unmet_dependency"],
            6,
            [
                make_tool_call_turn(call("b", "a")),
                make_tool_call_turn(call("a")),
                result("a"),
                result("b"),
            ],
        ),
        (["unmet_dependency"], 3, [make_tool_call_turn(call("b", "a")), result("b")]),
        (
            ["dependency_cycle"],
            5,
            [
                make_tool_call_turn(call("a", "b"), call("b", "a")),
                result("a"),
                result("b"),
            ],
        ),
        (["unanswered_call"], 2, [make_tool_call_turn(call("a"))]),
        (["orphan_result"], 1, [result("a")]),
        (
            ["duplicate_result"],
            4,
            [make_tool_call_turn(call("a")), result("a"), result("a")],
        ),
        (
            ["duplicate_call_id"],
            4,
            [make_tool_call_turn(call("a"), call("a")), result("a")],
        ),
        (
            ["missing_call_id", "orphan_result"],
            3,
            [make_tool_call_turn(call(None)), ("tool", "{not JSON")],
        ),
        (
            ["unknown_tool"],
            3,
            [make_tool_call_turn(call("a", name="sub")), result("a")],
        ),
        (
            ["malformed_arguments"],
            3,
            [make_tool_call_turn(call("a", arguments="{n: 1")), result("a")],
        ),
        (
            ["invalid_arguments add.n: minimum"],
            3,
            [make_tool_call_turn(call("a", arguments={"n": -1})), result("a")],
        ),
        (["unknown_role"], 2, [(None, None), ("assistant", '{"tool_calls": 5}')]),
    ]
    log_df = table(
        [
            (n, turn, *row)
            for n, (*_, turns) in enumerate(cases)
            for turn, row in enumerate(turns)
        ],
        LOG_SCHEMA,
    )
    formatted_df = formatter(log_df, TOOLS, 512).select(
        "conv_id", "problems", "n_steps"
    )
    assert_rows(
        formatted_df,
        [(n, problems, n_steps) for n, (problems, n_steps, _) in enumerate(cases)],
    )


def test_splits_long_and_irregular_conversations_into_bounded_ordered_parts(
    table, join_plan
):
    rows = [(None, turn, "user", str(turn)) for turn in range(-5, 40)]
    rows += [(None, None, "user", f"tie {n}") for n in range(99)]
    rows += [
        (None, 50, *make_tool_call_turn(call("a"))),
        (None, 900, *result("a", "x" * 2_000_000)),
    ] * 2
    log_df = table(rows, LOG_SCHEMA)

    def collect_parts(turns_per_part):
        parts = (
            format_conversations(log_df, TOOLS, turns_per_part)
            .orderBy("part")
            .collect()
        )
        assert all(part.valid for part in parts)
        return [json.loads(part.transcript)["messages"] for part in parts]

    small_parts = collect_parts(8)
    large_parts = collect_parts(1000)
    assert max(map(len, small_parts)) <= 16 and sum(small_parts, []) == sum(
        large_parts, []
    )
    assert [
        step.get("content", "")[:2] for step in large_parts[0] + large_parts[1]
    ] == [*map(str, range(-5, 40)), "", "", "xx"]
    assert list(map(len, large_parts)) == [5, 43, 99]


def generate_edge_case_log(n_conversations):
    """Generate a log with few distinct IDs and turn numbers.

    This makes ties, duplicates, dependency cycles and unmatched calls or results common.
    """
    rng = random.Random(5)
    call_ids = ["a", "b", "c", 7, None]

    def generate_turn():
        calls = [
            call(rng.choice(call_ids), *rng.sample(call_ids, rng.randrange(3)))
            for _ in range(3)
        ]
        return rng.choice(
            [
                make_tool_call_turn(*calls[: rng.randrange(4)]),
                result(rng.choice(call_ids)),
                ("user", "é"),
            ]
        )

    return [
        (n, rng.randrange(6), *generate_turn())
        for n in range(n_conversations)
        for _ in range(rng.randrange(1, 9))
    ]


def test_within_task_and_cross_task_joins_produce_same_transcripts(table):
    log_df = table(generate_edge_case_log(400), LOG_SCHEMA)
    within_df, across_df = (
        formatter(log_df, TOOLS, 8)
        for formatter in (format_within_tasks, format_across_tasks)
    )
    assert within_df.dtypes == across_df.dtypes and sorted(
        collect_tuples(within_df)
    ) == sorted(collect_tuples(across_df))


def test_long_conversation_does_not_affect_short_conversations(table, join_plan):
    short_rows = generate_edge_case_log(30)
    mixed_df = format_conversations(
        table(
            short_rows + [(99, turn, "user", "more") for turn in range(20)], LOG_SCHEMA
        ),
        TOOLS,
        8,
    )
    actual = sorted(collect_tuples(mixed_df))
    assert actual[:30] == sorted(
        collect_tuples(format_conversations(table(short_rows, LOG_SCHEMA), TOOLS, 8))
    )
    assert [n_steps for _, _, n_steps, *_ in actual[30:]] == [8, 8, 4]


def test_short_conversations_are_shuffled_once(table, plan_of):
    assert (
        plan_of(
            format_conversations(table(generate_edge_case_log(3), LOG_SCHEMA), TOOLS)
        ).count("Exchange")
        == 1
    )


def test_empty_input_returns_no_rows(table):
    assert_rows(format_conversations(table([], LOG_SCHEMA), TOOLS), [])


@pytest.mark.parametrize(
    "text",
    ['{"a": NaN}', '{"a": 1e999}', '{"a": "\\ud800"}', "[]", "{", '{"a":' * 100_000],
)
def test_invalid_json_object_is_parsed_as_plain_message(text):
    assert parse_json_object(text) is None
    assert [step.json for step in parse_steps("assistant", text, TOOLS)] == [
        to_canonical_json({"role": "assistant", "content": text})
    ]


@pytest.mark.parametrize(
    ("schema", "good", "bad", "broken"),
    [
        ({"type": "integer"}, 1, True, "$: type"),
        ({"type": ["string", "null"], "maxLength": 1}, None, "ab", "$: maxLength"),
        ({"enum": [1, "a"]}, 1, True, "$: enum"),
        ({"const": None}, None, 0, "$: const"),
        ({"exclusiveMaximum": 2}, 1.5, 2, "$: exclusiveMaximum"),
        ({"pattern": "^a"}, "ab", "ba", "$: pattern"),
        ({"items": {"required": ["x"]}}, [{"x": 1}], [{}], "$[*].x: required"),
        (
            {"properties": {"x": True}, "additionalProperties": False},
            {"x": 1},
            {"y": 1},
            "$.*: not allowed",
        ),
        ({"anyOf": [{"type": "array"}, {"type": "number"}]}, 1, "1", "$: anyOf"),
    ],
)
def test_validates_json_schema_keywords(schema, good, bad, broken):
    check_schema(schema)
    assert not list(find_violations(good, schema)) and list(
        find_violations(bad, schema)
    ) == [broken]


def test_rejects_schema_with_unsupported_keyword():
    with pytest.raises(ValueError, match="multipleOf"):
        check_schema({"properties": {"n": {"multipleOf": 2}}})
