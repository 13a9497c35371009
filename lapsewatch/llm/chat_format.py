"""Format conversations as training text with a loss mask, using only DataFrame functions.

A template defines how a turn is rendered, along with a finite-state machine that validates role
order: the state is the previous turn's role, and the transitions define which roles may follow.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    floor,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    max_by,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
)

PARTS = ("header", "body", "footer")
TURNS_PER_CHUNK = 4096
_ESCAPE = "\\"
_START, _UNKNOWN = 0, -1


@dataclass(frozen=True)
class Role:
    """A chat role: its rendered label, its allowed transitions and whether it is in the loss."""

    label: str
    followed_by: tuple[str, ...]
    may_open: bool = False
    may_close: bool = False
    loss: bool = False


def _default_roles() -> dict[str, Role]:
    return {
        "system": Role("System", ("user",), may_open=True),
        "user": Role("User", ("assistant",), may_open=True),
        "assistant": Role("Assistant", ("user", "tool"), may_close=True, loss=True),
        "tool": Role("Tool", ("assistant", "tool")),
    }


def _look_up(mapping: Mapping, key: Column) -> Column:
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, the role label, `label_end`, the text and `turn_end`.

    Backslashes and `control_strings` in the text are escaped as `\\0`, `\\1` and so on, so the text
    cannot inject turn delimiters and can always be restored. An unknown role is labelled `?`
    followed by its hex-encoded name.
    """

    roles: Mapping[str, Role] = field(default_factory=_default_roles)
    turn_start: str = "### "
    label_end: str = ": "
    turn_end: str = "</turn>\n"
    control_strings: tuple[str, ...] = ("###", "</turn>")
    loss_parts: tuple[str, ...] = ("body",)

    def __post_init__(self):
        controls = self.control_strings
        if len(controls) > 9 or any(
            _ESCAPE in s or s[:1] in string.digits for s in controls
        ):
            raise ValueError(
                "give up to 9 control strings without a backslash or a leading digit"
            )
        if not all(
            any(control in delimiter for control in controls)
            for delimiter in self._marks
        ):
            raise ValueError(
                "the start and the end of a turn must each hold a control string"
            )
        labels = {role.label for role in self.roles.values()}
        if len(labels) < len(self.roles) or any(
            self.label_end in label for label in labels
        ):
            raise ValueError("the labels must differ and must not hold the label's end")

    @property
    def _marks(self) -> tuple[str, str]:
        return self.turn_start, self.turn_end

    @property
    def _codes(self) -> list[tuple[Column, Column]]:
        reserved = (_ESCAPE, *self.control_strings)
        return [(lit(text), lit(f"{_ESCAPE}{n}")) for n, text in enumerate(reserved)]

    def escape(self, text: Column) -> Column:
        for raw, escaped in self._codes:
            text = replace(text, raw, escaped)
        return text

    def unescape(self, text: Column) -> Column:
        for raw, escaped in reversed(self._codes):
            text = replace(text, escaped, raw)
        return text

    def label_of(self, role: Column) -> Column:
        labels = {name: spec.label for name, spec in self.roles.items()}
        return coalesce(_look_up(labels, role), concat(lit("?"), F.hex(role)))

    def role_of(self, label: Column) -> Column:
        names = {spec.label: name for name, spec in self.roles.items()}
        return coalesce(
            _look_up(names, label), unhex(substr(label, lit(2))).cast("string")
        )

    def state_after(self, role: Column) -> Column:
        """Return the state that follows a turn by `role`."""
        states = {name: state for state, name in enumerate(self.roles, 1)}
        return coalesce(_look_up(states, role), lit(_UNKNOWN))

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether `role` is a valid transition from `state`."""
        transitions = {
            n: list(spec.followed_by) for n, spec in enumerate(self.roles.values(), 1)
        }
        transitions[_START] = [
            name for name, spec in self.roles.items() if spec.may_open
        ]
        return coalesce(array_contains(_look_up(transitions, state), role), lit(False))


def _run_state_machine(
    turns: DataFrame, template: ChatTemplate, turns_per_stretch: int
) -> DataFrame:
    """Add each turn's index in its conversation (`turn_no`) and the `state` before the turn.

    Long conversations are split by turn number into chunks (`stretch`) that run in parallel. Only
    chunk sizes and final states are combined to derive each chunk's offset and initial state.
    Single-chunk conversations (`is_whole`) need neither.
    """
    chunk_index = floor(col("turn") / turns_per_stretch).alias("number")
    states_df = turns.withColumns(
        {
            "stretch": struct("conv_id", chunk_index),
            "after": template.state_after(col("role")),
        }
    )
    chunk_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("number"))
    chunk_starts_df = (
        states_df.groupBy("conv_id", chunk_index)
        .agg(
            count("*").alias("size"),
            max_by("after", struct("turn", "role")).alias("exit"),
        )
        .select(
            struct("conv_id", "number").alias("stretch"),
            (F.sum("size").over(chunk_window) - col("size")).alias("turns_before"),
            lag("exit").over(chunk_window).alias("entry"),
            lead("size").over(chunk_window).alias("next_size"),
        )
        .filter("turns_before > 0 OR next_size > 0")
    )
    joined_df = states_df.join(chunk_starts_df, "stretch", "left")
    # Making `is_whole` a window partition key lets filters on it be pushed down below the sort.
    turn_window = Window.partitionBy("stretch", "is_whole").orderBy(
        "turn", "role", "text"
    )
    return joined_df.withColumn("is_whole", isnull("turns_before")).select(
        *turns.columns,
        "stretch",
        "is_whole",
        (coalesce("turns_before", lit(0)) + row_number().over(turn_window) - 1).alias(
            "turn_no"
        ),
        coalesce(lag("after").over(turn_window), "entry", lit(_START)).alias("state"),
    )


def format_segments(
    conversations: DataFrame,
    template: ChatTemplate,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    turns_per_stretch: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Return three rows per turn with `conv_id`, `segment_no`, `role`, `part`, `text` and `loss`.

    `in_order` indicates whether the turn is a valid transition, and `may_close` whether it may end
    the conversation. Out-of-order turns are still rendered, and the state machine continues from
    their role. Long conversations are not collected into a single task: `stretch` identifies the
    chunk that one task processed, and `is_whole` marks single-chunk conversations.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows count as separate turns. Rows with a null id form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    turns_df = conversations.select(
        col(id_column).alias("conv_id"),
        col(turn_column).alias("turn"),
        coalesce(role_column, lit("")).alias("role"),
        coalesce(text_column, lit("")).alias("text"),
    )
    role = col("role")
    part_texts = (
        concat(
            lit(template.turn_start), template.label_of(role), lit(template.label_end)
        ),
        template.escape(col("text")),
        lit(template.turn_end),
    )
    is_loss_role = role.isin(
        [name for name, spec in template.roles.items() if spec.loss]
    )
    segments = [
        struct(
            (col("turn_no") * len(PARTS) + part_index).alias("segment_no"),
            role,
            lit(part).alias("part"),
            text.alias("text"),
            (is_loss_role & lit(part in template.loss_parts)).alias("loss"),
        )
        for part_index, (part, text) in enumerate(zip(PARTS, part_texts))
    ]
    closing_roles = [name for name, spec in template.roles.items() if spec.may_close]
    return _run_state_machine(turns_df, template, turns_per_stretch).select(
        "conv_id",
        inline(array(*segments)),
        template.allows(col("state"), role).alias("in_order"),
        role.isin(closing_roles).alias("may_close"),
        "stretch",
        "is_whole",
    )


def join_segments(segments: DataFrame) -> DataFrame:
    """Aggregate to one row per `conv_id`, with its full `text` and ordered `segments`.

    Each conversation must fit in a single row. `in_order` indicates that every transition is valid,
    and `complete` that the last turn may end the conversation. Single-chunk conversations reuse
    the existing partitioning; only multi-chunk ones are shuffled again.
    """
    aggs = (
        sort_array(collect_list(struct("segment_no", "text", "loss"))).alias(
            "segments"
        ),
        bool_and("in_order").alias("in_order"),
        max_by("may_close", "segment_no").alias("complete"),
    )
    single_chunk_df = (
        segments.filter("is_whole")
        .groupBy("stretch", "conv_id")
        .agg(*aggs)
        .drop("stretch")
    )
    conversations_df = single_chunk_df.union(
        segments.filter("NOT is_whole").groupBy("conv_id").agg(*aggs)
    )
    return conversations_df.withColumn("text", array_join("segments.text", ""))


def parse_turns(text: Column | str, template: ChatTemplate) -> Column:
    """Parse a formatted conversation into the `role` and original `text` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        label_and_body = substr(rendered_turn, lit(len(template.turn_start) + 1))
        label = substring_index(label_and_body, template.label_end, 1)
        body = substr(label_and_body, length(label) + len(template.label_end) + 1)
        return struct(
            template.role_of(label).alias("role"), template.unescape(body).alias("text")
        )

    rendered_turns = split(text, f"\\Q{template.turn_end}\\E")
    return transform(array_remove(rendered_turns, ""), parse_turn)


def extract_loss_text(segments: Column | str, template: ChatTemplate) -> Column:
    """Concatenate the unescaped text of a conversation's loss segments, without a separator."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return array_join(
        transform(loss_segments, lambda segment: template.unescape(segment["text"])), ""
    )
