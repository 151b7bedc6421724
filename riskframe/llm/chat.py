"""Format chat turns as training texts with a loss mask, and parse them back, using only native Spark expressions."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.staging import stored
from riskframe.operators.ranking import with_positions
from riskframe.session import broadcast_if_small

_ESCAPE_PREFIX = "&#"
_SORTED_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings for the format `begin role_open ROLE role_close TEXT joint TEXT end role_open ...`.

    `joint` separates the turns merged into one message. Within a role or text, control strings and `&#` itself are
    escaped by replacing their first character with a numeric character reference, such as `&#60;/s>`.
    """

    begin: str = "<s>"
    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    joint: str = "<sep>"
    end: str = "</s>"

    def __post_init__(self) -> None:
        controls = astuple(self)
        if not all(controls) or sum(
            a.startswith(b) for a in controls for b in controls
        ) > len(controls):
            raise ValueError("No control string may be empty or begin with another")
        suffix_chars = "".join(control[1:] for control in controls)
        if "&" in suffix_chars or any(
            control[0] in f"{suffix_chars}&#;0123456789" for control in controls
        ):
            raise ValueError(
                "Control strings must hold no '&' and begin with a symbol that occurs only there"
            )

    def escaped(self, text: Column) -> Column:
        for raw, escape_sequence in self._references():
            text = F.replace(text, F.lit(raw), F.lit(escape_sequence))
        return text

    def unescaped(self, text: Column) -> Column:
        for raw, escape_sequence in reversed(self._references()):
            text = F.replace(text, F.lit(escape_sequence), F.lit(raw))
        return text

    def _references(self) -> list[tuple[str, str]]:
        return [
            (control, f"{_ESCAPE_PREFIX}{ord(control[0])};{control[1:]}")
            for control in (_ESCAPE_PREFIX, *astuple(self))
        ]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_turns: int = 1024,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) as rows of `conv_id`, `part`, `n_parts`, `formatted`, `loss_spans`.

    Consecutive turns with the same role are merged into one message. `loss_spans` holds the zero-based `start` and the
    `length`, in code points, of each `trained_role` text. Each conversation produces one row (part 0), unless it has
    more than `part_turns` turns: it is then split into self-contained examples of up to that many turns, which bounds
    the group size.

    A null role or text is treated as empty. Null turn numbers sort last. Ties are broken by role and text (across
    parts: by the first 64 characters of the text, then its hash), and duplicate rows are kept. Rows with a null
    `conv_id` form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    parts_df = _assign_parts(turns.select("conv_id", "turn", role, text), part_turns)
    keys = ["conv_id", "part", "n_parts"]
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
        )
    )
    grouped_df = parts_df.groupBy(*keys).agg(sorted_turns.alias("turns"))
    messages_df = grouped_df.withColumn(
        "messages", _merge_turns(F.col("turns"), template)
    )
    segments_df = messages_df.withColumn(
        "pieces", _render_segments(F.col("messages"), template, trained_role)
    )
    formatted = F.array_join("pieces.text", "")
    return segments_df.select(
        *keys,
        formatted.alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted text back into an array of (`role`, `text`) turns."""

    def split(text: Column, control: str) -> Column:
        return F.split(text, re.escape(control))

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescaped(
            F.substring_index(header_and_body[0], template.role_open, -1)
        ).alias("role")
        texts = F.transform(
            split(header_and_body[1], template.joint),
            lambda text: template.unescaped(text),
        )
        return F.transform(texts, lambda text: F.struct(role, text.alias("text")))

    messages = F.array_remove(split(formatted, template.end), "")
    return F.flatten(
        F.transform(
            F.transform(messages, lambda text: split(text, template.role_close)),
            parse_message,
        )
    )


def extract_trained_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the original, unescaped texts covered by the loss mask."""
    texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span["start"] + 1, span["length"]),
    )
    return F.transform(texts, lambda text: template.unescaped(text))


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's `part` and its conversation's `n_parts`. Only conversations that need splitting are sorted."""
    turn_counts_df = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = stored(
        turn_counts_df.where(F.col("count") > part_turns).select("long_id"),
        "long-chats",
    )
    single_part_cols = {"part": F.lit(0).cast("long"), "n_parts": F.lit(1).cast("long")}
    if long_ids_df.isEmpty():
        return turns.withColumns(single_part_cols)
    long_ids_df = broadcast_if_small(long_ids_df)
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))

    # Spark samples the sort keys, so keep them short. `origin` salts the key to spread duplicate rows across tasks.
    sort_keys = [
        F.asc_nulls_last("turn"),
        "role",
        F.left("text", F.lit(_SORTED_CHARS)),
        F.xxhash64("text"),
        "origin",
    ]
    long_turns_df = turns.withColumn("origin", F.spark_partition_id()).join(
        long_ids_df, join_condition, "semi"
    )
    split_df = with_positions(
        long_turns_df, ["conv_id"], sort_keys, partial(stored, label="turns")
    ).selectExpr(
        *turns.columns,
        f"(position - 1) div {part_turns} AS part",
        f"(group_size - 1) div {part_turns} + 1 AS n_parts",
    )
    return (
        turns.join(long_ids_df, join_condition, "anti")
        .withColumns(single_part_cols)
        .unionByName(split_df)
    )


def _merge_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive same-role turns into escaped (`role`, `texts`). Aggregates indices to avoid copying text."""

    def update_runs(runs: Column, index: Column) -> Column:
        last_run = F.try_element_at(runs, F.lit(-1))
        extended = F.array_append(
            F.slice(runs, 1, F.size(runs) - 1),
            last_run.withField("count", last_run["count"] + 1),
        )
        with_new_run = F.array_append(
            runs, F.struct(index.alias("first"), F.lit(1).alias("count"))
        )
        return F.when(
            turns[index]["role"] == F.get(turns, index - 1)["role"], extended
        ).otherwise(with_new_run)

    def build_message(run: Column) -> Column:
        texts = F.transform(
            F.slice(turns, run["first"] + 1, run["count"]),
            lambda turn: template.escaped(turn["text"]),
        )
        return F.struct(
            template.escaped(turns[run["first"]]["role"]).alias("role"),
            texts.alias("texts"),
        )

    empty_runs = F.array().cast("array<struct<first: int, count: int>>")
    return F.transform(
        F.aggregate(F.sequence(F.lit(0), F.size(turns) - 1), empty_runs, update_runs),
        build_message,
    )


def _render_segments(
    messages: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Render messages as ordered `text` segments, including control strings, with a `trained` loss-mask flag."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_message(message: Column) -> Column:
        def render_turn(text: Column, index: Column) -> Column:
            suffix = F.when(
                index + 1 < F.size(message["texts"]), template.joint
            ).otherwise(template.end)
            return F.array(
                make_segment(
                    text, message["role"] == template.escaped(F.lit(trained_role))
                ),
                make_segment(suffix),
            )

        header = F.concat(
            F.lit(template.role_open), message["role"], F.lit(template.role_close)
        )
        return F.concat(
            F.array(make_segment(header)),
            F.flatten(F.transform(message["texts"], render_turn)),
        )

    return F.concat(
        F.array(make_segment(F.lit(template.begin))),
        F.flatten(F.transform(messages, render_message)),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = F.struct(acc["position"].alias("start"), length.alias("length"))
        spans = F.when(
            segment["trained"], F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct(
            (acc["position"] + length).alias("position"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    initial_state = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
    return F.aggregate(
        segments, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )
