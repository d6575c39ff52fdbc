"""Turn conversations into training text with a loss mask, in built-in expressions.

A template declares a finite-state machine whose state is the role that spoke last. Each turn moves the machine to its
role, counts a violation if the template has no such move, and emits three segments: header, escaped text, end marker.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text
from tillbook.llm.spans import flat_map

# The state before the first turn.
START_STATE = None
_ESCAPE = "\\"
# Stands before the name of a role that the template does not declare.
_UNKNOWN_ROLE = "?"


@dataclass(frozen=True)
class Role:
    """A state: its ``label`` in the text, the states that it may follow, and whether it is learned and may be last."""

    label: str
    follows: tuple[str | None, ...]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class Template:
    """A turn is written as ``turn_start``, label, ``label_end``, text, ``turn_end``."""

    roles: Mapping[str, Role]
    turn_start: str = "### "
    label_end: str = ": "
    turn_end: str = "</turn>\n"

    def __post_init__(self) -> None:
        markers = (self.turn_start.strip(), self.label_end, self.turn_end.strip())
        if not all(markers) or re.search(r"[\\0-3]", "".join(markers)):
            raise ValueError(
                "markers must not be blank, nor hold a backslash or one of the digits 0 to 3"
            )
        if any(
            end.startswith(end[cut:])
            for end in markers[1:]
            for cut in range(1, len(end))
        ):
            raise ValueError("label_end and turn_end must not begin as they end")
        labels = [role.label for role in self.roles.values()]
        if len(set(labels)) < len(labels) or any(
            m in label for label in labels for m in (*markers, _UNKNOWN_ROLE)
        ):
            raise ValueError(
                f"labels must differ, and hold neither a marker nor '{_UNKNOWN_ROLE}'"
            )

    def escape(self, text: Column, in_label: bool = False) -> Column:
        """``text`` with a backslash and a digit for each backslash and each control string."""
        for control, code in self._codes(in_label):
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescape(self, text: Column, in_label: bool = False) -> Column:
        """The inverse of ``escape``."""
        for control, code in reversed(self._codes(in_label)):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def _codes(self, in_label: bool) -> list[tuple[str, str]]:
        controls = [
            _ESCAPE,
            self.turn_start.strip(),
            self.turn_end.strip(),
            *([self.label_end] if in_label else []),
        ]
        return [
            (control, f"{_ESCAPE}{digit}") for digit, control in enumerate(controls)
        ]


ASSISTANT_TEMPLATE = Template(
    {
        "system": Role("System", follows=(START_STATE,)),
        "user": Role("User", follows=(START_STATE, "system", "assistant")),
        "assistant": Role("Assistant", follows=("user", "tool"), loss=True, final=True),
        "tool": Role("Tool", follows=("assistant", "tool")),
    }
)


def format_conversations(
    turns: DataFrame,
    template: Template = ASSISTANT_TEMPLATE,
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    There is one row for each ``conv_id`` and ``part``, a stretch of ``turns_per_part`` turn numbers, so that no task
    has to hold a huge conversation. The machine's state passes from part to part. The columns are ``is_whole``
    (it is the only part), ``n_turns``, ``segments`` (``text``, ``loss``), ``formatted`` (the segments joined) and
    ``violations``: the turns that may not follow the one before, plus one if the conversation ends here and may not.

    No turn is dropped, however long, misplaced or repeated. A null text or role is empty, and an undeclared role is a
    violation without loss. Null turn numbers come last. Ties are in order of role, then of text. Rows with a null
    ``conv_id`` form one conversation.
    """
    part = F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1))
    # As fields of one key, nulls match each other, and the join needs no second shuffle of the texts.
    key = F.struct("conv_id", part.alias("part")).alias("key")
    by_part = turns.select(
        key, "turn", *(sanitize_text(name).alias(name) for name in ("role", "text"))
    ).groupBy("key")
    parts = by_part.agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    in_order = Window.partitionBy("key.conv_id").orderBy("key.part")
    borders = by_part.agg(F.max(F.struct("turn", "role"))["role"].alias("exit")).select(
        "key",
        F.lag("exit").over(in_order).alias("entry"),
        F.lead("exit").over(in_order).isNull().alias("is_last"),
    )
    return (
        parts.join(borders, "key")
        .select(
            "key.*",
            (F.col("entry").isNull() & F.col("is_last")).alias("is_whole"),
            F.size("turns").cast("long").alias("n_turns"),
            _find_violations(
                F.col("turns.role"), F.col("entry"), F.col("is_last"), template
            ).alias("violations"),
            flat_map(
                F.col("turns"),
                lambda turn: _emit_segments(turn["role"], turn["text"], template),
            ).alias("segments"),
        )
        .withColumn("formatted", F.concat_ws("", "segments.text"))
    )


def parse_turns(formatted: Column, template: Template = ASSISTANT_TEMPLATE) -> Column:
    """The turns (``role``, ``text``) that a formatted text was made from."""
    role_of = _literal_map({role.label: name for name, role in template.roles.items()})

    def parse(turn: Column) -> Column:
        halves = F.split(
            F.substr(turn, F.lit(len(template.turn_start) + 1)),
            re.escape(template.label_end),
            2,
        )
        undeclared = template.unescape(
            F.substr(halves[0], F.lit(len(_UNKNOWN_ROLE) + 1)), in_label=True
        )
        role = F.coalesce(role_of[halves[0]], undeclared)
        return F.struct(role.alias("role"), template.unescape(halves[1]).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.turn_end)), ""), parse
    )


def extract_loss_text(
    segments: Column, template: Template = ASSISTANT_TEMPLATE
) -> Column:
    """The texts of the segments that are learned, unescaped and joined."""
    return template.unescape(
        F.concat_ws("", F.filter(segments, lambda segment: segment["loss"])["text"])
    )


def _find_violations(
    roles: Column, entry: Column, is_last: Column, template: Template
) -> Column:
    """Run the machine over ``roles``, from the state ``entry``."""

    def move(state: Column, role: Column) -> Column:
        return F.struct(state.cast("string").alias("state"), role.alias("role"))

    def step(run: Column, role: Column) -> Column:
        illegal = ~F.array_contains(legal, move(run["state"], role))
        return F.struct(
            role.alias("state"),
            (run["violations"] + illegal.cast("int")).alias("violations"),
        )

    def finish(run: Column) -> Column:
        may_end = run["state"].isin(
            [name for name, role in template.roles.items() if role.final]
        )
        return run["violations"] + (is_last & ~may_end).cast("int")

    roles_after = [
        (state, name) for name, role in template.roles.items() for state in role.follows
    ]
    legal = F.array(*(move(F.lit(state), F.lit(name)) for state, name in roles_after))
    return F.aggregate(
        roles,
        F.struct(entry.alias("state"), F.lit(0).alias("violations")),
        step,
        finish,
    )


def _emit_segments(state: Column, text: Column, template: Template) -> Column:
    """The segments that the machine emits on entering ``state``."""
    labels = _literal_map({name: role.label for name, role in template.roles.items()})
    label = F.coalesce(
        labels[state],
        F.concat(F.lit(_UNKNOWN_ROLE), template.escape(state, in_label=True)),
    )
    segments = [
        (
            F.concat(F.lit(template.turn_start), label, F.lit(template.label_end)),
            F.lit(False),
        ),
        (
            template.escape(text),
            state.isin([name for name, role in template.roles.items() if role.loss]),
        ),
        (F.lit(template.turn_end), F.lit(False)),
    ]
    return F.array(
        *(
            F.struct(content.alias("text"), loss.alias("loss"))
            for content, loss in segments
        )
    )


def _literal_map(entries: Mapping[str, str]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items())))
