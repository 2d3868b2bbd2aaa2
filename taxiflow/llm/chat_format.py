"""Chat formatting: turn rows into training text with a loss flag per segment.

A template declares the markers around a turn, the roles whose text is trained on, and which
role may follow which. Turn order is checked by a finite-state machine over the roles. All steps
are DataFrame functions.

Control strings inside a text cannot end its turn: ``<|`` is written ``<\\|``, and each further
backslash between the two characters gains one more, so the text can be read back exactly.

Defined results: turns go by number, then role, then text; a null role or text is empty;
repeated turns stay; a conversation with an unexpected role is formatted and marked invalid.
One conversation is one row, so it must fit a task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """``follows`` maps a role, or ``""`` at the start, to the roles that may come next."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


CHATML = Template()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _valid(turns: Column, template: Template) -> Column:
    """Run the state machine: the state is the last role, or null once a role was unexpected."""
    moves = F.array(*[F.array(F.lit(a), F.lit(b)) for a, following in template.follows.items() for b in following])
    return F.aggregate(turns, F.lit(""), lambda state, t: F.when(F.array_contains(moves, F.array(state, t.role)), t.role)).isNotNull()


def format_chats(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation: ``segments`` (text, loss), their concatenation ``formatted``, ``valid``."""
    row = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                _segment(F.concat(F.lit(template.start), F.url_encode(t.role), F.lit(template.after_role)), F.lit(False)),
                _segment(escape(t.text), t.role.isin(*template.trained)),
                _segment(F.lit(template.end), F.lit(False)),
            ),
        )
    )
    chats = chats.select("conv_id", _valid(F.col("turns"), template).alias("valid"), segments.alias("segments"))
    return chats.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(formatted: Column, template: Template = CHATML) -> Column:
    """Parse a formatted chat back into its turns (role, text)."""
    quoted = "\\Q" + template.end + "\\E"
    written = F.filter(F.split(formatted, quoted), lambda x: F.startswith(x, F.lit(template.start)))

    def turn(x: Column) -> Column:
        cut = F.instr(x, template.after_role)
        role = F.url_decode(F.substring(x, F.lit(len(template.start) + 1), cut - len(template.start) - 1))
        return F.struct(role.alias("role"), unescape(F.substring(x, cut + len(template.after_role), F.length(x))).alias("text"))

    return F.transform(written, turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss flags, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text)), "")


def chat_digest(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """Read every formatted chat back: number of turns, digests of the turns and of the trained text."""
    chats = format_chats(turns, template).withColumns({"turns": read_turns(F.col("formatted"), template), "trained": trained_text(F.col("segments"))})
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
