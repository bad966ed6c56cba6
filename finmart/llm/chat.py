"""Chat formatting: turns of a conversation become one marked-up text with a loss mask.

A `ChatTemplate` declares everything: the marks around a turn, which roles
carry loss, and the finite-state machine of allowed role orders. Only built-in
column functions run, so a conversation never leaves the JVM.

Marks cannot be forged by a text. In roles and texts the escape character and
the first character of every mark are written as the escape character plus a
code letter, so no mark can appear there, and `unescape` restores the original.

Defined cases: a null text or role counts as empty; rows with the same turn
number are ordered by role and text, repeated rows are kept; rows with a null
conversation id form one conversation; rows with a null turn come first; an
unknown role makes the order invalid but is still formatted.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
#: Code letters written after the escape character, by the character they stand for.
CODES = {"\\": "b", "<": "l", ">": "g"}


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss roles and allowed role orders of a chat format.

    A turn is written as `turn_open` role `role_end` text `turn_end`. Each mark
    must start with a character of `CODES`. `moves` maps a state and a role to
    the next state; a conversation is valid if it ends in one of `final`.
    """

    turn_open: str = "<turn:"
    role_end: str = ">"
    turn_end: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "instructed",
            ("start", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final: tuple[str, ...] = ("asked", "answered")

    def __post_init__(self):
        for mark in (self.turn_open, self.role_end, self.turn_end):
            if mark[:1] not in CODES or mark[0] == ESCAPE:
                raise ValueError(f"a mark must start with one of {sorted(set(CODES) - {ESCAPE})}: {mark!r}")


def escape(text: Column) -> Column:
    """`text` without any character that can start a mark."""
    for char, code in CODES.items():  # the escape character itself goes first
        text = F.replace(text, F.lit(char), F.lit(ESCAPE + code))
    return text


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    for char, code in reversed(CODES.items()):  # the escape character itself comes last
        text = F.replace(text, F.lit(ESCAPE + code), F.lit(char))
    return text


def final_state(roles: Column, template: ChatTemplate) -> Column:
    """State of the template's machine after an array of roles; null if a role isn't allowed where it stands."""
    steps = F.create_map(*[F.lit(x) for (state, role), after in template.moves.items() for x in (f"{state}\n{role}", after)])
    return F.aggregate(roles, F.lit(template.start), lambda state, role: F.try_element_at(steps, F.concat(state, F.lit("\n"), role)))


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text).

    Returns conv_id, `segments` (array of text and loss flag, in order),
    `formatted` (the segments joined), and `valid_order`. The loss segments hold
    exactly the escaped texts of the loss roles. A conversation becomes one row,
    so it must fit in memory; nothing else is gathered.
    """
    t = template or ChatTemplate()
    rows = turns.select(
        "conv_id", F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row")
    )
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.transform(
        "rows",
        lambda r: F.array(
            segment(F.concat(F.lit(t.turn_open), escape(r["role"]), F.lit(t.role_end)), F.lit(False)),
            segment(escape(r["text"]), r["role"].isin(*t.loss_roles)),
            segment(F.lit(t.turn_end), F.lit(False)),
        ),
    )
    state = final_state(F.transform("rows", lambda r: r["role"]), t)
    return ordered.select(
        "conv_id", F.flatten(pieces).alias("segments"), F.coalesce(state.isin(*t.final), F.lit(False)).alias("valid_order")
    ).select("conv_id", "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "valid_order")


def parse_chat(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    t = template or ChatTemplate()
    quoted = lambda mark: "\\Q" + mark + "\\E"
    pieces = F.split(formatted, quoted(t.turn_end))
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end mark
    role_ends = lambda p: F.locate(t.role_end, p)
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescape(F.substring(p, F.lit(len(t.turn_open) + 1), F.instr(p, F.lit(t.role_end)) - len(t.turn_open) - 1)).alias("role"),
            unescape(F.substring(p, F.instr(p, F.lit(t.role_end)) + len(t.role_end), F.length(p))).alias("text"),
        ),
    )


def chat_digests(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Digests of formatted chats, read back from the formatted texts and loss segments."""
    turns = parse_chat(F.col("formatted"), template)
    read = F.array_join(F.transform(turns, lambda r: F.concat(r["role"], F.lit("\n"), r["text"], F.lit("\n"))), "")
    loss = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    return chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(read, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )
