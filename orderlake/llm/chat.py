"""Conversations as training text, with the parts that carry loss marked.

A template states for each role how its turns open and close and whether their
text is learned from. A finite-state machine over the roles checks the order
of turns. The result is a list of segments, each with its loss flag; joined,
they are the training text. Control strings that occur inside a turn's text
get a backslash after their first character (one more, if some are there), so
that they are ordinary text and can be restored exactly.

A conversation is one training text, so its turns come together in one row;
nothing else is gathered.

Defined results: turns are ordered by number, then role, then text, and
repeated rows are turns of their own; a null text is empty; a null role is the
role without a name; roles the template does not know are formatted in a
general way; conversations out of order are formatted too, with ``error``
naming the first turn that breaks the order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How roles are written, and which role may follow which."""

    #: Role: (opening, closing, whether the text carries loss).
    turns: dict[str, tuple[str, str, bool]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>", False),
        "user": ("[INST]", "[/INST]", False),
        "assistant": ("<s>", "</s>", True),
    })
    #: Role before (none at the start): roles allowed next.
    order: dict[str, list[str]] = field(default_factory=lambda: {
        "": ["system", "user"], "system": ["user"], "user": ["assistant"], "assistant": ["user"],
    })
    #: Roles that may end a conversation.
    last: tuple[str, ...] = ("assistant",)


#: Turns of other roles; the role's name stands in hexadecimal digits.
OTHER_OPEN, OTHER_CLOSE = "<<ROLE:", "<</ROLE>>"


def _quoted(text: str) -> str:
    return "".join("\\" + c if c in r"\[](){}.*+?^$|/" else c for c in text)


def _controls(template: ChatTemplate) -> str:
    """A pattern of control strings: first character, backslashes, the rest."""
    marks = [m for opening, closing, _ in template.turns.values() for m in (opening, closing)]
    rest = sorted({m[1:] for m in [*marks, OTHER_OPEN, OTHER_CLOSE]}, key=lambda m: (-len(m), m))
    firsts = "".join(sorted({_quoted(m[0]) for m in [*marks, OTHER_OPEN]}))
    return rf"([{firsts}])(\\*)(?=({'|'.join(map(_quoted, rest))}))"


def escape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, _controls(template), r"$1\\$2")


def unescape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, _controls(template).replace(r"(\\*)", r"\\(\\*)"), "$1$2")


def _per_role(role: Column, template: ChatTemplate, k: int, other: Column) -> Column:
    out = F.when(F.lit(False), other)
    for name, parts in template.turns.items():
        out = out.when(role == name, F.lit(parts[k]))
    return out.otherwise(other)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """conv_id, segments (text and loss flag), formatted text, and error (null
    when the order of roles is right), from conv_id, turn, role and text."""
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        role = turn["role"]
        named = F.concat(F.lit(OTHER_OPEN), F.hex(role.cast("binary")), F.lit(">>"))
        return F.array(
            F.struct(_per_role(role, template, 0, named).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"], template).alias("text"),
                     _per_role(role, template, 2, F.lit(False)).alias("loss")),
            F.struct(_per_role(role, template, 1, F.lit(OTHER_CLOSE)).alias("text"), F.lit(False).alias("loss")))

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.order.items():
            allowed = allowed | ((state["role"] == before) & turn["role"].isin(after))
        return F.struct(turn["role"].alias("role"), (state["place"] + 1).alias("place"),
                        F.coalesce(state["wrong"], F.when(~allowed, state["place"])).alias("wrong"))

    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("wrong"))
    error = F.aggregate("turns", start, step, lambda end: F.when(
        end["wrong"].isNotNull(), F.format_string("turn %d is out of order", end["wrong"])
    ).when(~end["role"].isin(*template.last), F.lit("the last turn is missing")))
    return (chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), error.alias("error"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role and text) that a formatted conversation was made from."""
    opens = "|".join([*(_quoted(o) for o, _, _ in template.turns.values()), OTHER_OPEN + "[0-9A-F]*>>"])
    closes = "|".join([*(_quoted(c) for _, c, _ in template.turns.values()), _quoted(OTHER_CLOSE)])
    pattern = F.lit(rf"(?s)({opens})(.*?)({closes})")

    def turn(mark: Column, text: Column) -> Column:
        role = F.decode(F.unhex(F.regexp_extract(mark, OTHER_OPEN + "([0-9A-F]*)>>", 1)), "UTF-8")
        for name, (opening, _, _) in template.turns.items():
            role = F.when(mark == opening, name).otherwise(role)
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    return F.zip_with(F.regexp_extract_all(formatted, pattern, F.lit(1)),
                      F.regexp_extract_all(formatted, pattern, F.lit(2)), turn)
