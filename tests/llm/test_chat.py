"""Tests for chat layout parsing and templating. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from playmart.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    extract_canonical_turns,
    field_paths,
    turns_from_rows,
)
from playmart.llm.chat_template import Template, format_chats
from tests.llm.support import get_physical_plan
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("side_by_side")

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Yo")]


def records(spark, values):
    texts = (
        value if isinstance(value, str | None) else json.dumps(value)
        for value in values
    )
    df = make_df(spark, list(enumerate(texts)), "conv_id bigint, record string")
    return df.selectExpr("*", "1 AS turns", "2 AS layout", "3 AS fingerprint")


def convert_chats(spark, values, layouts=LAYOUTS):
    rows = (
        extract_canonical_turns(records(spark, values), layouts)
        .orderBy("conv_id")
        .collect()
    )
    return [
        (row.layout, row.turns and [tuple(turn) for turn in row.turns]) for row in rows
    ]


def test_all_layouts_normalize_to_same_turns(spark):
    values = [
        {
            "id": 7,
            "messages": [
                {"content": text, "role": role, "n": 1} for role, text in EXCHANGE
            ],
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yo"},
            ]
        },
        {
            "dialog": {
                "turns": [{"speaker": r, "utterance": {"text": t}} for r, t in EXCHANGE]
            }
        },
        {
            "output": "Yo",
            "instruction": "Hi",
            "input": None,
            "meta": {"prompt": "unrelated"},
        },
        {"prompt": "Hi", "completion": "Yo", "messages": None},
        {"question": "Hi", "answer": "Yo"},
    ]
    assert convert_chats(spark, values) == [
        (layout.name, EXCHANGE) for layout in LAYOUTS
    ]


def test_handles_optional_and_missing_fields(spark):
    values = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"messages": [{"role": "user"}, {"content": "Hm"}, None]},
    ]
    assert convert_chats(spark, values) == [
        (
            "instruction",
            [("system", "Be brief"), ("user", "Add\n\n1 2"), ("assistant", "3")],
        ),
        ("messages", [("user", ""), ("", "Hm"), ("", "")]),
    ]


def test_unrecognized_records_have_null_turns_until_layout_is_declared(spark):
    values = [None, "", "{cut", "[1]", {"prompt": "Hi"}, {"q": {"in": "Hi"}, "a": "Yo"}]
    values += [{"messages": [{"speaker": "user", "says": "Hi"}]}]
    values += [{"messages": "Hi"}, {"messages": []}]
    assert convert_chats(spark, values) == [(None, None)] * len(values)
    custom_layout = Layout(
        "own", ("q.in", "a"), (Turn("user", ("q.in",)), Turn("assistant", ("a",)))
    )
    assert convert_chats(spark, values, [*LAYOUTS, custom_layout])[5] == (
        "own",
        EXCHANGE,
    )
    with pytest.raises(ValueError):
        convert_chats(
            spark,
            values,
            [
                custom_layout,
                Layout("twin", custom_layout.required, custom_layout.parts),
            ],
        )


def test_paths_are_nested_and_fingerprints_ignore_order_and_values(spark):
    value = F.parse_json(F.lit('{"a": [{"b": {"c": 1}}, {"d": []}], "e": null}'))
    (paths,) = spark.range(1).select(field_paths(value, 5)).first()
    assert paths == ["a", "a[].b", "a[].b.c", "a[].d"]
    values = [
        {"prompt": "a", "completion": "b"},
        {"completion": 1, "prompt": 2},
        {"prompt": "a"},
    ]
    baseline, same_schema, different_schema = (
        extract_canonical_turns(records(spark, values)).select("fingerprint").collect()
    )
    assert baseline == same_schema != different_schema


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(spark):
    chats = extract_canonical_turns(
        records(spark, [{"prompt": "é&", "completion": "</s>"}])
    )
    formatted = format_chats(chats)
    row = formatted.first()
    assert row.formatted == (
        "<|im_start|>user\né&amp;<|im_end|><|im_start|>assistant\n<&;/s><|im_end|>"
    )
    assert [
        row.formatted.encode()[start : start + length]
        for start, length in row.loss_spans
    ] == [b"<&;/s>"]
    assert not any(
        node in get_physical_plan(formatted)
        for node in ("Exchange", "Python", "MapInArrow")
    )


@pytest.mark.parametrize(
    "template", [Template(), Template("[INST]", "</s>", ("[/INST]",))]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [template.turn_start, template.turn_end, *template.reserved]
    fragments += ["&;", "&amp;", "&nl;", "<|im_", "end|>", *"&;01<>/s\n 🙂"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def random_turn():
        return rng.choice(["assistant", "user", random_text()]), random_text()

    chats = [[random_turn() for _ in range(5)] for _ in range(300)]
    chats.append([("assistant", "long</s>" * 100_000), *EXCHANGE * 1000])
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]
    text_col = F.col("formatted")
    spans_col = F.col("loss_spans")
    formatted = format_chats(
        turns_from_rows(make_df(spark, rows, TURN_SCHEMA)), template
    )
    parsed_cols = template.parse(text_col), template.learned_text(text_col, spans_col)
    assert len(
        results := formatted.select("conv_id", text_col, *parsed_cols).collect()
    ) == len(chats)
    for conv_id, full_text, turns, loss_text in results:
        assert [tuple(turn) for turn in turns] == chats[conv_id]
        assert loss_text == "".join(
            content for role, content in chats[conv_id] if role == "assistant"
        )
        assert (
            full_text.count(template.turn_start)
            == full_text.count(template.turn_end)
            == len(turns)
        )
        assert not any(token in full_text for token in template.reserved)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    rows = make_df(
        spark, [*rows, (1, 1, "user", "a"), (None, 2, "user", "c")], TURN_SCHEMA
    )
    actual = {
        row.conv_id: [t.text for t in row.turns]
        for row in turns_from_rows(rows).collect()
    }
    assert actual == {1: ["", "a", "a", "b", "last"], None: ["c"]}
    assert (
        turns_from_rows(rows.selectExpr("*", "0 AS part"), turns_per_part=1).count()
        == 4
    )


def test_formatted_parts_concatenate_to_full_conversation(cluster_spark):
    turn_rows = [
        (1, i, ("user", "assistant")[i % 2], f"</s> {i}") for i in range(-5, 300)
    ]
    df = make_df(cluster_spark, [(1, None, "user", "last"), *turn_rows], TURN_SCHEMA)
    parts = format_chats(
        turns_from_rows(df, turns_per_part=20), keys=("conv_id", "part")
    )
    parts = parts.withColumn("task", F.spark_partition_id()).collect()
    parts.sort(key=lambda row: (row.part is None, row.part))
    full_text = format_chats(turns_from_rows(df)).first().formatted
    assert "".join(row.formatted for row in parts) == full_text
    assert len({row.task for row in parts}) > 4


def test_handles_null_turns_empty_turns_and_empty_input(spark):
    turns_expr = "if(id = 0, NULL, cast(array() AS array<struct<role: string, text: string>>)) AS turns"
    chats = spark.range(2).selectExpr(
        "id AS conv_id", turns_expr, "1 AS pieces", "2 AS formatted"
    )
    assert [tuple(row) for row in format_chats(chats).collect()] == [
        (0, None, None),
        (1, "", []),
    ]
    assert format_chats(extract_canonical_turns(records(spark, []))).count() == 0


@pytest.mark.parametrize("end", ["", "]]", "&end", "amp", "|>x"])
def test_rejects_unparseable_end_marker(end):
    with pytest.raises(ValueError):
        Template(turn_end=end)
