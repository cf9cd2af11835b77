"""Conversations as training text that can be read back exactly, with the spans to learn from.

Turns are written between control strings. What was written is read by the
grammar of the template and compared with the source; content that doesn't come back
as it was, because it holds control strings or looks escaped, is escaped. Only
DataFrame functions run here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line end in a role, which itself ends at the first line end.
LINE = "<|line|>"


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, one more where there are some."""
    return F.regexp_replace(text, F.lit(r"<(\\*)\|"), F.lit(r"<$1\\|"))


def unescape(text: Column) -> Column:
    """Take one backslash between ``<`` and ``|`` away."""
    return F.regexp_replace(text, F.lit(r"<\\(\\*)\|"), F.lit(r"<$1|"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(LINE), F.lit("\n")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation; null for a turn that breaks the grammar.

    The grammar: every turn is the start string, a role, a line end, a text without control
    strings, the end string and a line end.
    """
    pieces = F.split(formatted, START.replace("|", r"\|"), -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substring(piece, F.char_length(role) + 2, F.char_length(piece)), END, 1)
        whole = (piece == F.concat(role, F.lit("\n"), text, F.lit(END + "\n"))) & ~role.contains(END)
        return F.when(whole, F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text")))

    # Nothing may stand before the first start string.
    return F.when(F.get(pieces, F.lit(0)) == "", F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn))


def _comes_back(role: Column, text: Column) -> Column:
    """Whether a turn written as it is reads as itself."""
    written = F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))
    return F.coalesce(read_turns(written) == F.array(F.struct(role.alias("role"), text.alias("text"))), F.lit(False))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", learn: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``id_col`` and segments (text, learn).

    Joined, the segments are the formatted conversation (``formatted``). Those marked
    ``learn`` are the texts of the ``learn`` roles, and nothing else; they are the loss mask.
    Turns are escaped only where they would not be read back as they are. The
    whole conversation is read once more, and one that differs from its source stops the job.

    Null roles and texts count as empty. Turns are ordered by number, those
    without one last, then by role and text; repeated rows stay. Rows without an id form
    one conversation. An empty table gives an empty table. Other columns are
    ignored. A conversation is one value, so it has to fit into one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col), F.struct(F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), _comes_back(role, text).alias("plain")).alias("t"))
    talks = rows.groupBy(id_col).agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def segments(t: Column) -> Column:
        own_role, own_text = (F.when(t["plain"], t[c]).otherwise(e(t[c])) for c, e in (("role", _escape_role), ("text", escape)))
        parts = ((F.concat(F.lit(START), own_role, F.lit("\n")), F.lit(False)), (own_text, t["role"].isin(*learn)), (F.lit(END + "\n"), F.lit(False)))
        return F.array(*(F.struct(x.alias("text"), mask.alias("learn")) for x, mask in parts))

    talks = talks.withColumn("segments", F.flatten(F.transform("turns", segments)))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    same = read_turns(formatted(F.col("segments"))) == source
    return talks.select(id_col, F.when(same, F.col("segments")).otherwise(F.raise_error(F.lit("a formatted conversation doesn't read as its source"))).alias("segments"))


def formatted(segments: Column) -> Column:
    """The text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every conversation formatted, and lengths and digests of what the result reads as.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end of each turn),
    loss_chars, loss_sha256 (of all text to learn from) and formatted_chars.
    """
    d = format_conversations(turns).select("conv_id", formatted(F.col("segments")).alias("formatted"), learned_text(F.col("segments")).alias("learned"))
    d = d.withColumn("turns", read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return d.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
