"""Format conversations for training, with a loss mask flag on each text segment."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    lead,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.operators.slicing import CUT_COUNT, SLICE, slice_series

START_STATE = "start"

_TURN_ORDER = ["unnumbered", "turn", "role"]
_ENTRY_SCHEMA = "struct<place: long, state: string>"
_AUDIT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, in_order boolean, may_end boolean"
)
_OPEN_TURN_SCHEMA = "place long, said string, learned string"
_AUDITS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the allowed role order and the roles included in the loss.

    A turn consists of ``turn_start``, the role, ``role_end``, the text, ``turn_end`` and
    ``separator``. ``transitions`` maps each state and allowed role to the next state, beginning
    at ``START_STATE``. Control strings in the text are escaped by inserting ``escape`` after their
    first character, and ``escape`` itself is doubled. This prevents turn injection and keeps
    escaping reversible.
    """

    turn_start: str
    role_end: str
    turn_end: str
    separator: str
    transitions: Mapping[str, Mapping[str, str]]
    final_states: tuple[str, ...]
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    other_controls: tuple[str, ...] = ()
    escape: str = "\N{WORD JOINER}"

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "the escape must be one character, and control strings two others"
            )
        if re.fullmatch(r"[\w.*%+-]?", self.role_end[:1], re.ASCII):
            raise ValueError(
                "role_end must start with a character that no encoded role can hold"
            )
        suffixes = (
            control[i:] for control in self.controls for i in range(1, len(control))
        )
        if any(
            (self.turn_end + self.separator).startswith(suffix) for suffix in suffixes
        ):
            raise ValueError(
                "the end of a text could join turn_end to form a control string"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings reserved for the template."""
        return (self.turn_start, self.turn_end, *self.other_controls)

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        pattern = "|".join(map(_escape_regex, (self.escape, *self.controls)))
        return regexp_replace(text, f"(?s)(?={pattern}).", f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        return regexp_replace(text, f"(?s){_escape_regex(self.escape)}(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Format one turn as ``(text, loss)`` segments. The role is URL-encoded."""
        in_loss = role.isin(list(self.loss_roles))
        encoded_role = self.escaped(url_encode(role))
        parts = [
            (
                concat(lit(self.turn_start), encoded_role, lit(self.role_end)),
                lit(False),
            ),
            (self.escaped(text), in_loss),
            (lit(self.turn_end), in_loss & lit(self.loss_on_turn_end)),
            (lit(self.separator), lit(False)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` turns."""

        def parse_turn(raw_turn: Column) -> Column:
            role = substring_index(raw_turn, self.role_end, 1)
            body = substr(raw_turn, length(role) + len(self.role_end) + 1)
            text = self.unescaped(substring_index(body, self.turn_end, 1))
            return struct(
                url_decode(self.unescaped(role)).alias("role"), text.alias("text")
            )

        parts = split(formatted, _escape_regex(self.turn_start))
        return transform(F.filter(parts, lambda _, i: i > 0), parse_turn)


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    role_end="\n",
    turn_end="<|im_end|>",
    separator="\n",
    transitions={
        START_STATE: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final_states=("answered",),
    other_controls=("<|endoftext|>",),
)


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate the role order of ``(conv_id, turn, role, text)`` rows and format them as segments.

    Returns one row per turn: ``conv_id``, ``place`` (zero-based position), ``role``, ``state``
    (after the turn), ``in_order``, ``may_end`` (whether the conversation can validly end here),
    ``is_last`` and ``segments``. From the first invalid transition onward, ``state`` is null and
    ``in_order`` is false. These turns are still formatted so the caller can decide what to drop.

    Turns are sorted by turn number (nulls last), then role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one
    conversation, and extra columns are ignored. Long conversations are split into slices that are
    processed in parallel, each starting from the previous slice's end state. Only turns with the
    same number and role are guaranteed to share a slice.
    """
    normalized_df = turns.select(
        *("conv_id", "turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        # Wrap the ID in a struct to get a null-safe join key.
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
    )
    state_machine = _TurnStateMachine(
        {state: dict(targets) for state, targets in template.transitions.items()}
    )
    sliced_df, has_splits = slice_series(
        normalized_df, normalized_df.count(), ["conversation"], _TURN_ORDER
    )
    if has_splits:
        start_states_df = _compute_slice_start_states(
            sliced_df.where(col(CUT_COUNT) > 0), state_machine
        )
        sliced_df = sliced_df.join(
            broadcast(start_states_df), ["conversation", SLICE], "left"
        )
    else:
        sliced_df = sliced_df.withColumn("entry", lit(None).cast(_ENTRY_SCHEMA))
    slice_window = Window.partitionBy("conv_id", SLICE).orderBy(*_TURN_ORDER, "text")
    is_last = lead(SLICE).over(slice_window).isNull() & (col(SLICE) == col(CUT_COUNT))
    sorted_df = (
        sliced_df.withColumn("is_last", is_last)
        .sortWithinPartitions("conv_id", SLICE, *_TURN_ORDER, "text")
        .select("conv_id", SLICE, "entry", "role", "text", "is_last")
    )
    state_schema = StructType(
        [*sorted_df.schema, *StructType.fromDDL("place long, state string")]
    )
    in_order = col("state").isNotNull()
    return sorted_df.mapInArrow(state_machine.walk, state_schema).select(
        *("conv_id", "place", "role", "state"),
        in_order.alias("in_order"),
        (in_order & col("state").isin(list(template.final_states))).alias("may_end"),
        "is_last",
        template.segments(col("role"), col("text")).alias("segments"),
    )


def _compute_slice_start_states(
    sliced_df: DataFrame, state_machine: _TurnStateMachine
) -> DataFrame:
    """Compute each slice's start position and state. Returns at most two small rows per split."""
    key_schema = sliced_df.select("conversation", SLICE).schema
    summary_schema = StructType(
        [*key_schema, *StructType.fromDDL("turns long, exits array<string>")]
    )
    return (
        sliced_df.select(*key_schema.names, "turn", "role")
        .groupBy(key_schema.names)
        .applyInArrow(lambda turns: state_machine.effect(turns), summary_schema)
        .groupBy("conversation")
        .applyInArrow(
            lambda slices: state_machine.entries(slices),
            StructType([*key_schema, *StructType.fromDDL(f"entry {_ENTRY_SCHEMA}")]),
        )
    )


@dataclass(frozen=True)
class _TurnStateMachine:
    """Validates role order on executors. After an invalid transition, the state stays None."""

    transitions: dict[str, dict[str, str]]

    def step(self, state: str | None, role: str) -> str | None:
        return self.transitions.get(state, {}).get(role)

    def effect(self, turns: pa.Table) -> pa.Table:
        """Summarize a slice as its turn count and its end state for each possible start state."""
        roles = turns.sort_by([("turn", "ascending"), ("role", "ascending")])[
            "role"
        ].to_pylist()
        end_states = [reduce(self.step, roles, state) for state in self.transitions]
        keys = {name: turns[name][:1] for name in ("conversation", SLICE)}
        end_states = pa.array([end_states], pa.list_(pa.string()))
        return pa.table({**keys, "turns": [len(roles)], "exits": end_states})

    def entries(self, slices: pa.Table) -> pa.Table:
        """Derive each slice's start position and state from one conversation's slice summaries."""
        slices = slices.sort_by(SLICE)
        positions, states = [0], [START_STATE]
        for summary in slices.to_pylist()[:-1]:
            positions.append(positions[-1] + summary["turns"])
            states.append(dict(zip(self.transitions, summary["exits"])).get(states[-1]))
        entries = pa.StructArray.from_arrays([positions, states], ["place", "state"])
        return slices.select(["conversation", SLICE]).append_column("entry", entries)

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each turn's position and resulting state.

        A slice with a null ``entry`` starts at position 0 in ``START_STATE``.
        """
        current_key = None
        position = 0
        state = START_STATE
        for batch in batches:
            positions, states = [], []
            columns = (
                batch[name].to_pylist() for name in ("conv_id", SLICE, "entry", "role")
            )
            for *key, entry, role in zip(*columns):
                if key != current_key:
                    current_key, (position, state) = key, (
                        entry.values() if entry else (0, START_STATE)
                    )
                state = self.step(state, role)
                positions.append(position)
                states.append(state)
                position += 1
            batch = batch.append_column("place", pa.array(positions, pa.int64()))
            yield batch.append_column("state", pa.array(states, pa.string()))


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Parse the output of :func:`format_turns` and compute counts and checksums of its text.

    Returns one row per conversation: ``n_turns`` and ``turns_sha256`` (over role, newline, text,
    newline for each parsed turn), ``loss_chars`` and ``loss_sha256`` (over the unescaped text
    included in the loss), ``formatted_chars``, and the last turn's ``in_order`` and ``may_end``.

    Input rows may be in any order. A conversation that is complete within one batch is aggregated
    before the shuffle. The rest are shuffled and each is streamed through a single task, because
    SHA-256 must be computed sequentially.
    """
    full_text = array_join(col("segments")["text"], "")
    loss_text = array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    parsed_df = formatted_df.withColumn("turns", template.parse(full_text)).select(
        *("conv_id", "place", "in_order", "may_end", "is_last"),
        size("turns").cast("long").alias("n_turns"),
        length(full_text).cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("said"),
        template.unescaped(loss_text).alias("learned"),
    )
    audit_schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    partial_schema = StructType([*audit_schema, *StructType.fromDDL(_OPEN_TURN_SCHEMA)])
    return (
        parsed_df.mapInArrow(
            partial(_audit_complete_conversations, to_arrow_schema(partial_schema)),
            partial_schema,
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(
            partial(_audit_remaining_conversations, to_arrow_schema(audit_schema)),
            audit_schema,
        )
    )


def _audit_complete_conversations(
    types: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, group in groupby(batch.to_pylist(), itemgetter("conv_id")):
            turns = list(group)
            is_contiguous = all(
                turn["place"] == position for position, turn in enumerate(turns)
            )
            rows += (
                [_audit_conversation(turns)]
                if is_contiguous and turns[-1]["is_last"]
                else turns
            )
        yield pa.RecordBatch.from_pylist(rows, types)


def _audit_remaining_conversations(
    types: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    audits = (
        _audit_conversation(turns) for _, turns in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(audits, _AUDITS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, types)


def _audit_conversation(turns: Iterable[dict]) -> dict:
    """Aggregate one conversation's turns into an audit row, or return its existing audit row."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter()
    for turn in turns:
        if turn.get("turns_sha256"):
            return turn
        totals["n_turns"] += turn["n_turns"]
        totals["formatted_chars"] += turn["formatted_chars"]
        totals["loss_chars"] += len(turn["learned"])
        turns_hash.update(turn.pop("said").encode())
        loss_hash.update(turn.pop("learned").encode())
    return {
        **turn,
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
