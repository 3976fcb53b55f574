"""Tests for chat formatting. All conversations and tools are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import col, try_parse_json

from gridlume.llm import chat
from gridlume.llm.chat import TOOL_CALLS, format_chats
from gridlume.llm.json_schema import conforms_to_schema
from gridlume.sources.tables import scan_table
from tests.llm.corpora import read_stored_rows, with_clashing_columns
from tests.rows import to_sorted_tuples

TURNS_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS}, tool_call_id string"
TOOLS = {"look": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_tool_call(
    call_id: str | None, *deps: str, arguments: str | None = "{}", name: str = "look"
) -> tuple:
    return call_id, name, arguments, list(deps)


def make_tool_call_turn(*calls: tuple) -> tuple:
    return "assistant", None, list(calls), None


def answers(call_id: str | None, text: str = "done") -> tuple:
    return "tool", text, None, call_id


def formatted(spark, conversations: list[list[tuple]], **options):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    return (
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), TOOLS, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def to_canonical_json(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_calls_are_ordered_linked_and_serialised_canonically(spark):
    arguments = '{ "z": [1.50, {"b": null, "a": "\\u00e9\\n"}], "n": 2 }'
    turns = [
        ("user", 'Say "hi"', None, None),
        make_tool_call_turn(
            make_tool_call("b", "a"), make_tool_call("a", arguments=arguments)
        ),
    ]
    turns += [
        answers("b", "second"),
        ("assistant", "Waiting", None, None),
        answers("a", "first"),
    ]
    calls = [
        {"id": "a", "name": "look", "arguments": json.loads(arguments)},
        {"id": "b", "name": "look", "arguments": {}, "depends_on": ["a"]},
    ]
    messages = [
        {"role": "user", "content": 'Say "hi"'},
        {"role": "assistant", "tool_calls": calls},
        {"role": "tool", "content": "first", "tool_call_id": "a"},
        {"role": "tool", "content": "second", "tool_call_id": "b"},
        {"role": "assistant", "content": "Waiting"},
    ]
    assert list(map(tuple, formatted(spark, [turns]))) == [
        (0, 0, 5, 2, [], True, to_canonical_json({"messages": messages}))
    ]
    parts = formatted(spark, [turns], turns_per_part=2)
    assert [json.loads(part.json)["messages"] for part in parts] == [
        messages[:4],
        messages[4:],
    ]


def test_calls_with_random_dependencies_are_sorted_by_topological_level(spark):
    rng = random.Random(0)
    conversations = []
    expected = []
    for _ in range(30):
        deps = {
            str(n): [str(m) for m in range(n) if rng.random() < 0.3]
            for n in range(rng.randint(1, 12))
        }
        input_order = rng.sample(list(deps), len(deps))
        conversations.append(
            [
                make_tool_call_turn(
                    *(
                        make_tool_call(call_id, *deps[call_id])
                        for call_id in input_order
                    )
                ),
                *map(answers, reversed(input_order)),
            ]
        )
        sorter, order = TopologicalSorter(deps), []
        sorter.prepare()
        while ready := sorter.get_ready():
            order += sorted(ready, key=input_order.index)
            sorter.done(*ready)
        expected.append(order)
    for row, order in zip(formatted(spark, conversations), expected, strict=True):
        request, *results = json.loads(row.json)["messages"]
        assert (
            [call["id"] for call in request["tool_calls"]]
            == [result["tool_call_id"] for result in results]
            == order
        )


def test_reports_each_validation_error_without_dropping_messages(spark):
    cases = [
        (
            [],
            [
                make_tool_call_turn(make_tool_call("a")),
                answers("a"),
                make_tool_call_turn(make_tool_call("b", "a")),
                answers("b"),
            ],
        ),
        (
            ["dependency_cycle"],
            [
                make_tool_call_turn(make_tool_call("a", "b"), make_tool_call("b", "a")),
                answers("a"),
                answers("b"),
            ],
        ),
        (
            ["duplicate_call_id"],
            [
                make_tool_call_turn(make_tool_call("a")),
                make_tool_call_turn(make_tool_call("a")),
                answers("a"),
            ],
        ),
        (
            ["duplicate_result"],
            [make_tool_call_turn(make_tool_call("a")), answers("a"), answers("a")],
        ),
        (
            ["invalid_arguments"],
            [
                make_tool_call_turn(make_tool_call("a", arguments='{"n": 1.5}')),
                answers("a"),
            ],
        ),
        (
            ["malformed_arguments"],
            [
                make_tool_call_turn(make_tool_call("a", arguments='{"n": ')),
                answers("a"),
            ],
        ),
        (
            ["malformed_arguments", "missing_call_id"],
            [make_tool_call_turn(make_tool_call(None, arguments=None))],
        ),
        (["missing_result"], [make_tool_call_turn(make_tool_call("a"))]),
        (["missing_role"], [(None, "text", None, None)]),
        (["orphan_result"], [answers("a"), answers(None)]),
        (
            ["unknown_dependency"],
            [
                make_tool_call_turn(make_tool_call("a", "b")),
                answers("a"),
                make_tool_call_turn(make_tool_call("b")),
                answers("b"),
            ],
        ),
        (
            ["unknown_tool"],
            [make_tool_call_turn(make_tool_call("a", name="other")), answers("a")],
        ),
    ]
    rows = formatted(spark, [turns for _, turns in cases])
    actual = [
        (row.problems, row.valid, len(json.loads(row.json)["messages"])) for row in rows
    ]
    assert actual == [(problems, not problems, len(turns)) for problems, turns in cases]


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        (
            {"type": "integer", "minimum": 1, "exclusiveMaximum": 3},
            ["1", "2.0"],
            ["0", "3", "1.5", '"1"', "true", "null"],
        ),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
            ['"a😀"', "null"],
            ['"abc"', '"b"', "1", "{"],
        ),
        (
            {"enum": ["1", 2, None, {"b": 1, "a": 2}]},
            ['"1"', "2.0", "null", '{"a":2,"b":1}'],
            ["1", '"2"', "{}"],
        ),
        (
            {"items": {"type": "boolean"}, "minItems": 1},
            ["[true]", "7"],
            ["[]", "[true, 1]", "[null]"],
        ),
        (
            {
                "properties": {"a.b": {"required": ["c"]}},
                "required": ["a.b"],
                "additionalProperties": False,
            },
            ['{"a.b": {"c": null}}', '{"a.b": null}'],
            ["{}", '{"a.b": {}}', '{"a.b": 1, "x": null}'],
        ),
    ],
)
def test_validates_values_against_json_schema(spark, schema, valid, invalid):
    values_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )
    actual = dict(
        values_df.select(
            "text", conforms_to_schema(try_parse_json("text"), schema)
        ).collect()
    )
    assert actual == {text: text in valid for text in valid + invalid}


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(col("value"), {"oneOf": []})


def test_plain_conversations_round_trip_without_python_udfs(
    spark, sample_dir, capsys, monkeypatch
):
    monkeypatch.setattr(chat, "materialized", lambda df: df)
    expected = {}
    for conv_id, _, role, text in sorted(
        read_stored_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    ):
        expected.setdefault(conv_id, []).append({"role": role, "content": text})
    result = format_chats(scan_table(spark, sample_dir, "conversations"), TOOLS)
    serialised = [
        (conv_id, to_canonical_json({"messages": messages}))
        for conv_id, messages in expected.items()
    ]
    assert to_sorted_tuples(result, "conv_id", "json") == serialised
    format_chats(
        spark.createDataFrame(
            [(1, 1, *make_tool_call_turn(make_tool_call("a")))], TURNS_SCHEMA
        ),
        TOOLS,
    ).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", plan
    )


def test_edge_case_rows(spark):
    long_text = "word " * 500_000
    turns = [
        (1, 0, "user", None),
        (1, 1, "user", ""),
        (1, 1, "user", ""),
        (1, 2, "user", long_text),
        (1, 2, "user", "tie"),
    ]
    turns += [
        (1, None, "user", "no turn"),
        (None, 0, "user", "no conversation"),
        (None, None, None, None),
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame([(*turn, [None], None) for turn in turns], TURNS_SCHEMA)
    )
    *null_key_rows, conversation = (
        format_chats(turns_df, TOOLS).orderBy("n_messages").collect()
    )
    assert [row.problems[-1] for row in null_key_rows] == ["unplaced_turn"] * 3
    contents = [
        message.get("content") for message in json.loads(conversation.json)["messages"]
    ]
    assert (
        conversation.valid
        and contents[:2] == [None, ""]
        and sorted(contents[2:]) == ["tie", long_text]
    )


def test_keeps_tied_turns_in_their_conversation_and_drops_exact_duplicates(spark):
    tied_turns = [(1, 0, "user", f"text {i}", None, None) for i in range(17)]
    later_turns = [
        (1, 1, "user", "again", None, None),
        (1, 2, *make_tool_call_turn(make_tool_call("a"))),
        (1, 3, *answers("a")),
    ]
    result = format_chats(
        spark.createDataFrame((tied_turns + later_turns) * 20, TURNS_SCHEMA), TOOLS
    )
    actual = sorted(
        map(tuple, result.select("n_messages", "n_calls", "problems").collect())
    )
    assert actual == [(20, 1, [])]


def test_matches_parallel_calls_to_results_sharing_a_turn_number(spark):
    sizes, rows = (16, 17, 300), []
    for size in sizes:
        rows.append(
            (
                size,
                0,
                *make_tool_call_turn(*(make_tool_call(str(i)) for i in range(size))),
            )
        )
        rows += [(size, 1, *answers(str(i))) for i in range(size)]
    result = (
        format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), TOOLS)
        .orderBy("conv_id")
        .collect()
    )
    for row, size in zip(result, sizes, strict=True):
        result_call_ids = [
            message["tool_call_id"] for message in json.loads(row.json)["messages"][1:]
        ]
        assert row.valid and result_call_ids == list(map(str, range(size)))


def test_splits_skewed_turn_numbers_across_parts_preserving_order(spark):
    rows = [
        (1, turn, "user", f"turn {turn}", None, None)
        for turn in (-45, 0, 3, 20, 21, 90)
    ]
    for call_id in map(str, range(200)):
        rows += [
            (1, 1, *make_tool_call_turn(make_tool_call(call_id))),
            (1, 2, *answers(call_id)),
        ]
        rows += [(1, turn, "user", call_id, None, None) for turn in (-25, 45)]
    turns_df = spark.createDataFrame(rows * 2, TURNS_SCHEMA)
    (unsplit,) = format_chats(turns_df, TOOLS, turns_per_part=1000).collect()
    parts = format_chats(turns_df, TOOLS, turns_per_part=20).orderBy("part").collect()
    messages = [
        message for part in parts for message in json.loads(part.json)["messages"]
    ]
    assert messages == json.loads(unsplit.json)["messages"] and len(messages) == len(
        rows
    )
    assert len({part.part for part in parts}) == len(parts)
    assert all(part.valid and part.n_messages - part.n_calls <= 40 for part in parts)


def test_empty_input_with_no_tools(spark):
    assert format_chats(spark.createDataFrame([], TURNS_SCHEMA), {}).count() == 0
