"""Formatting conversations for training, with built-in expressions only.

A template declares how each role's turns are marked, which of them the model learns from, and a finite-state
machine that says in which order roles may speak. Texts are escaped reversibly, so none can forge a marker.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import let, prefix_scan
from tillwatch.operators.frames import union_by_name

ESCAPE = "\\"

# A conversation is worked on in blocks of this many turn numbers, so that a very long one spreads over many tasks.
BLOCK_TURNS = 256


@dataclass(frozen=True)
class TurnFormat:
    """What surrounds a role's text, and whether the text and the closing marker count towards the loss."""

    prefix: str
    suffix: str
    loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written and which are well-formed.

    ``transitions`` maps each state to the roles that may speak in it and the state that follows; the first state
    is the start. ``controls`` are the strings that only the template may write, and every marker holds one. A
    role without a format is written as ``other``, with its name and ``other_separator`` before the text.
    """

    begin: str
    turns: Mapping[str, TurnFormat]
    other: TurnFormat
    other_separator: str
    controls: tuple[str, ...]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str] = field(default_factory=frozenset)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError("a control string needs two characters and no backslash")
        for one, other in product(self.controls, repeat=2):
            if (
                one != other
                and one in other
                or any(other.startswith(one[cut:]) for cut in range(1, len(one)))
            ):
                raise ValueError(f"the control strings {one!r} and {other!r} overlap")
        formats = [*self.turns.values(), self.other]
        for marker in [
            self.other_separator,
            *(turn.prefix for turn in formats),
            *(turn.suffix for turn in formats),
        ]:
            if not any(control in marker for control in self.controls):
                raise ValueError(
                    f"a text could forge the marker {marker!r}, which holds no control string"
                )
        if sum(
            one.prefix.startswith(other.prefix)
            for one, other in product(formats, repeat=2)
        ) > len(formats):
            raise ValueError("no role's prefix may start with another's")
        if not {
            state for moves in self.transitions.values() for state in moves.values()
        } <= set(self.transitions):
            raise ValueError("a transition leads to an undeclared state")

    def escaped(self, text: Column) -> Column:
        """Doubles each backslash, and breaks each control string with one after its first character."""
        inside = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return F.regexp_replace(text, rf"\\|{inside}", r"$0\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def next_state(self, state: Column, role: Column) -> Column:
        """States are numbered from 0 as declared. The number after the last is a trap for forbidden moves."""
        numbers = {name: number for number, name in enumerate(self.transitions)}
        moves = F.when(F.lit(False), 0)
        for name, allowed in self.transitions.items():
            for speaker, following in allowed.items():
                moves = moves.when(
                    (state == numbers[name]) & (role == speaker), numbers[following]
                )
        return moves.otherwise(len(numbers))


INSTRUCT = ChatTemplate(
    begin="<s>",
    turns={
        "system": TurnFormat("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": TurnFormat("[INST] ", " [/INST]"),
        "assistant": TurnFormat("[REPLY] ", "</s>", loss=True),
        "tool": TurnFormat("[TOOL] ", " [/TOOL]"),
    },
    other=TurnFormat("[TURN] ", " [/TURN]"),
    other_separator=" [TEXT] ",
    controls=(
        *("<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[REPLY]"),
        *("[TOOL]", "[/TOOL]", "[TURN]", "[TEXT]", "[/TURN]"),
    ),
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=frozenset({"answered"}),
)


def chat_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``text``) as three segments each: prefix, text and suffix.

    A segment has its ``conv_id``, a gapless ``position`` from 0, the ``role``, its ``text`` and its ``loss`` flag.
    ``in_order`` is false from a conversation's first forbidden turn on, and ``complete`` says that the machine
    is in a final state after this turn. Faulty conversations are formatted all the same, for the caller to filter.

    Turns are ordered by number, nulls first, with ties and repeated rows all kept and ordered by role and text.
    A null role or text is empty, and long texts stay whole. Rows without a ``conv_id`` form one conversation.
    Other columns are ignored, and an empty table gives no rows.
    """
    return _format_blocks(
        turns, template, block_turns, spread_by=["conv_id", "block"]
    ).drop("block")


def _format_blocks(
    turns: DataFrame, template: ChatTemplate, block_turns: int, spread_by: list[str]
) -> DataFrame:
    """Shuffles the texts once. The state in which a block is entered joins its turns there, as a further row."""
    turns = turns.select(
        "conv_id",
        F.floor(F.col("turn").cast("long") / block_turns).alias("block"),
        F.col("turn").cast("long"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    entries = _block_entry_states(
        turns.groupBy("conv_id", "block").agg(_collect_in_turn_order("role")), template
    )
    blocks = (
        union_by_name(turns, entries)
        .repartition(*spread_by)
        .groupBy("conv_id", "block")
    )
    blocks = blocks.agg(
        _collect_in_turn_order("role", "text"),
        F.max("state").alias("state"),
        F.max("before").alias("before"),
    )
    states = F.aggregate(
        "turns.role",
        F.array("state"),
        lambda seen, role: F.array_append(
            seen, template.next_state(F.element_at(seen, -1), role)
        ),
    )
    steps = F.arrays_zip("turns", F.slice(states, 2, F.size("turns")).alias("state"))
    spoken = blocks.select(
        "conv_id", "block", "before", F.posexplode(steps).alias("place", "step")
    )
    spoken = spoken.selectExpr(
        "conv_id", "block", "before + place AS number", "step.turns.*", "step.state"
    )

    final = [
        number
        for number, name in enumerate(template.transitions)
        if name in template.final_states
    ]
    return spoken.select(
        "*", F.posexplode(_build_segments(template)).alias("part", "segment")
    ).select(
        "conv_id",
        "block",
        (3 * F.col("number") + F.col("part")).alias("position"),
        "role",
        "segment.*",
        (F.col("state") < len(template.transitions)).alias("in_order"),
        F.col("state").isin(final).alias("complete"),
    )


def _collect_in_turn_order(*columns: str) -> Column:
    """Aggregates some columns of a block's turns."""
    return F.sort_array(
        F.collect_list(F.when(F.col("role").isNotNull(), F.struct("turn", *columns)))
    ).alias("turns")


def _block_entry_states(blocks: DataFrame, template: ChatTemplate) -> DataFrame:
    """The ``state`` in which each block is entered and the turns ``before`` it. No text is read for this.

    A block is summed up by where it leads from every state, so that only these summaries meet per conversation.
    """

    def leads_to(state: Column) -> Column:
        return F.aggregate(
            "turns.role",
            state,
            lambda current, role: template.next_state(current, role),
        )

    def passage(moves: Column, turns: Column) -> Column:
        return F.struct(moves.alias("moves"), turns.cast("long").alias("turns"))

    def followed_by(first: Column, second: Column) -> Column:
        moves = F.transform(first["moves"], lambda state: second["moves"][state])
        return passage(moves, first["turns"] + second["turns"])

    every_state = F.sequence(F.lit(0), F.lit(len(template.transitions)))
    summary = F.struct(
        "block",
        passage(F.transform(every_state, leads_to), F.size("turns")).alias("passage"),
    )
    conversations = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(summary)).alias("blocks")
    )
    so_far = F.slice(
        prefix_scan(
            F.col("blocks.passage"), followed_by, passage(every_state, F.lit(0))
        ),
        1,
        F.size("blocks"),
    )
    pairs = conversations.select(
        "conv_id",
        F.inline(F.arrays_zip("blocks.block", so_far)).alias("block", "so_far"),
    )
    return pairs.selectExpr(
        "conv_id", "block", "so_far.moves[0] AS state", "so_far.turns AS before"
    )


def _build_segments(template: ChatTemplate) -> Column:
    def written(turn: TurnFormat, *label: Column) -> Column:
        prefix = F.concat(
            F.when(F.col("number") == 0, template.begin).otherwise(""),
            F.lit(turn.prefix),
            *label,
        )
        parts = (
            (prefix, False),
            (template.escaped(F.col("text")), turn.loss),
            (F.lit(turn.suffix), turn.suffix_loss),
        )
        return F.array(
            *(
                F.struct(text.alias("text"), F.lit(loss).alias("loss"))
                for text, loss in parts
            )
        )

    segments = written(
        template.other, template.escaped(F.col("role")), F.lit(template.other_separator)
    )
    for role, turn in template.turns.items():
        segments = F.when(F.col("role") == role, written(turn)).otherwise(segments)
    return segments


def render_chats(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """The :func:`chat_segments` as one training text per conversation, for conversations that fit into one value.

    The result has ``conv_id``, the ``formatted`` text, the ``loss_spans`` in it (code points, end exclusive),
    and whether the conversation as a whole is ``in_order`` and ``complete``.
    """
    return _render_blocks(turns, template, BLOCK_TURNS, per=["conv_id"])


def render_chat_blocks(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """:func:`render_chats` for conversations of any length: a row per ``block`` of so many turn numbers.

    No task holds a whole conversation. Its blocks' texts, joined in order with a null block first, are the whole
    text. ``loss_spans`` count from the block's start, and the two flags tell how things stand at its end.
    """
    return _render_blocks(turns, template, block_turns, per=["conv_id", "block"])


def _render_blocks(
    turns: DataFrame, template: ChatTemplate, block_turns: int, per: list[str]
) -> DataFrame:
    """Joins the segments in the task that formatted them, so there is no further shuffle."""

    def span(part: Column, start: Column) -> Column:
        return F.when(
            part["loss"],
            F.struct(
                start.alias("start"), (start + F.length(part["text"])).alias("end")
            ),
        )

    parts = F.sort_array(
        F.collect_list(F.struct("position", "text", "loss", "in_order", "complete"))
    ).alias("parts")
    starts = prefix_scan(
        F.transform("parts.text", lambda text: F.length(text)),
        lambda total, length: total + length,
    )
    return (
        _format_blocks(turns, template, block_turns, spread_by=per)
        .groupBy(*per)
        .agg(parts)
        .select(
            *per,
            F.array_join("parts.text", "").alias("formatted"),
            F.array_compact(F.zip_with("parts", starts, span)).alias("loss_spans"),
            *(
                F.element_at("parts", -1)[name].alias(name)
                for name in ("in_order", "complete")
            ),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The ``role`` and original ``text`` of each turn, recovered from a formatted conversation alone."""

    def inside(written: Column, turn: TurnFormat) -> Column:
        return F.substring(
            written,
            len(turn.prefix) + 1,
            F.length(written) - len(turn.prefix + turn.suffix),
        )

    def spoken(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), template.unescaped(text).alias("text"))

    def read(written: Column) -> Column:
        halves = F.split(
            inside(written, template.other), re.escape(template.other_separator), 2
        )
        found = let(halves, lambda half: spoken(template.unescaped(half[0]), half[1]))
        for role, turn in template.turns.items():
            found = F.when(
                written.startswith(turn.prefix),
                spoken(F.lit(role), inside(written, turn)),
            ).otherwise(found)
        return found

    formats = [*template.turns.values(), template.other]
    pattern = "(?s)" + "|".join(
        f"{re.escape(turn.prefix)}.*?{re.escape(turn.suffix)}" for turn in formats
    )
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 0), read)
