"""Tests that conversations round-trip through formatting and parsing. All turns are synthetic."""

import random
import re

import pytest

from lapsewatch.llm.chat_format import (
    ChatTemplate,
    Role,
    format_segments,
    join_segments,
    extract_loss_text,
    parse_turns,
)
from lapsewatch.llm.inputs import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import large_data_session, assert_same_rows, make_df, to_tuples

DEFAULT_TEMPLATE = ChatTemplate()
TAGGED_TEMPLATE = ChatTemplate(
    turn_start="<|start|>",
    label_end="\n",
    turn_end="<|end|>",
    control_strings=("<|", "|>"),
)
FRAGMENTS = [*"\\ # ## Assistant </turn> </turn 0 1 <| |>".split(), "### ", ": ", "\n"]
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": "narrator"}


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, SCHEMAS["conversations"], list(rows))
    )


def test_formats_short_conversation_into_segments(spark):
    turns_df = make_turns_df(
        spark, [(1, 9, "assistant", "### ok \\"), (1, 2, "user", "hi</turn>")]
    )
    segments_df = format_segments(turns_df, DEFAULT_TEMPLATE)
    assert sorted(to_tuples(segments_df.select("segment_no", "text", "loss"))) == [
        (0, "### User: ", False),
        (1, "hi\\2", False),
        (2, "</turn>\n", False),
        (3, "### Assistant: ", False),
        (4, "\\1 ok \\0", True),
        (5, "</turn>\n", False),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|collect_list", get_physical_plan(segments_df)
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("turns_per_stretch", [1, 2, 4096])
def test_state_machine_validates_role_order_across_chunks(spark, turns_per_stretch):
    valid = {"ua": True, "suauata": True, "uau": False, "s": False}
    invalid = {"a": True, "uua": True, "uasua": True, "ut": False, "u?a": True}
    role_orders = [*valid, *invalid]
    rows = [
        (n, turn_no, ROLES[role], "")
        for n, order in enumerate(role_orders)
        for turn_no, role in enumerate(order)
    ]
    turns_df = make_turns_df(large_data_session(spark), rows)
    joined_df = join_segments(
        format_segments(turns_df, DEFAULT_TEMPLATE, turns_per_stretch=turns_per_stretch)
    )
    expected = [
        (n, order in valid, (valid | invalid)[order])
        for n, order in enumerate(role_orders)
    ]
    assert_same_rows(joined_df.select("conv_id", "in_order", "complete"), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
def test_turns_with_edge_cases_and_control_strings_round_trip(spark, template):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "long " * 100_000]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(8))) for _ in range(900)]
    roles = ["user", "assistant", "assistant", "User", "?", "a: ###", "", None]
    turn_numbers = [*range(-5, 40), None]
    conv_ids = [*range(20), *[None] * 10]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:30]
    segments_df = format_segments(
        make_turns_df(spark, rows), template, turns_per_stretch=8
    )
    parsed_df = join_segments(segments_df).select(
        "conv_id",
        parse_turns("text", template),
        extract_loss_text("segments", template),
    )
    expected = {conv_id: [] for conv_id, *_ in rows}
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns, loss_text in parsed_df.collect():
        expected_turns = [turn[2:] for turn in sorted(expected.pop(conv_id))]
        assert to_tuples(turns) == expected_turns
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
    assert not expected


def test_short_conversations_are_joined_without_a_second_shuffle(spark):
    rows = [
        (n, turn_no, ROLES[role], "hello")
        for n in range(50)
        for turn_no, role in enumerate("uaua")
    ]
    joined_df = join_segments(
        format_segments(
            make_turns_df(large_data_session(spark), rows), DEFAULT_TEMPLATE
        )
    )
    assert len(joined_df.collect()) == 50
    plan_nodes = re.findall(
        r"Exchange|partial_collect_list|Window", get_physical_plan(joined_df)
    )
    assert plan_nodes[:2] == ["partial_collect_list", "Window"]
    assert plan_nodes.count("partial_collect_list") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        join_segments(
            format_segments(make_turns_df(spark, []), DEFAULT_TEMPLATE)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"control_strings": ("###",)},
        {"control_strings": ("###", "</turn>", "\\n")},
        {"roles": {"a": Role("Same", ()), "b": Role("Same", ())}},
    ],
)
def test_rejects_template_that_cannot_round_trip(changes):
    with pytest.raises(ValueError):
        ChatTemplate(**changes)
