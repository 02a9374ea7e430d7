"""Chat conversations as training strings, built by Spark expressions only.

Template: every block starts with a ``<turn>`` line that names the role,
and ends with ``</turn>``.  Adjacent turns of one role share a block; a
``<more>`` line divides them.  Structural marks always begin a line.  The
same strings inside a text get a backslash in front, in addition to any they
have, so no text can open or close a turn and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(\\*)(</?turn>|<more>)"
ESCAPED = r"\\(\\*)(</?turn>|<more>)"


def escape(text: Column) -> Column:
    """``text`` with one more backslash before every control string."""
    return F.regexp_replace(text, CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, ESCAPED, "$1$2")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, pieces) per conversation of ``turns`` (conv_id, turn, role, text).

    ``pieces`` is an array of (piece, learn) that joins to ``formatted``;
    learn marks the texts of ``learn_role``, the loss mask.  Turns are sorted by
    turn, role and text, so ties and repeated rows have a fixed order and all stay.
    Null roles and texts count as empty, rows without conv_id form one conversation.
    """
    said = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def place(i: Column, step: int) -> Column:
        return F.get(F.col("said"), i + F.lit(step))["role"]

    def pieces(turn: Column, i: Column) -> Column:
        merged = place(i, -1).eqNullSafe(turn["role"]) & (i > 0)
        ends = ~place(i, 1).eqNullSafe(turn["role"])
        head = F.when(merged, F.lit("\n<more>\n")).otherwise(
            F.concat(F.lit("<turn>"), _escape_role(turn["role"]), F.lit("\n"))
        )
        tail = F.when(ends, F.lit("\n</turn>\n")).otherwise(F.lit(""))
        return F.array(
            F.struct(head.alias("piece"), F.lit(False).alias("learn")),
            F.struct(escape(turn["text"]).alias("piece"), (turn["role"] == learn_role).alias("learn")),
            F.struct(tail.alias("piece"), F.lit(False).alias("learn")),
        )

    built = sorted_turns.select("conv_id", F.flatten(F.transform("said", pieces)).alias("pieces"))
    return built.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "pieces")


def parse_turns(formatted: Column) -> Column:
    """The (role, text) turns that ``formatted`` was built from."""
    blocks = F.slice(F.split(F.concat(F.lit("\n"), formatted), "\n<turn>"), 2, 2_000_000_000)

    def block_turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring(block, F.length(role) + 2, F.length(block))
        return F.transform(
            F.split(F.regexp_replace(body, r"\n</turn>\n?\z", ""), "\n<more>\n"),
            lambda text: F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, block_turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation gives when it is read back.

    Number and digest of its turns, length and digest of the text under the
    loss mask, and the length of the formatted string.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("pieces", lambda p: p["learn"]), lambda p: unescape(p["piece"])), "").alias("learn"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learn").cast("long").alias("loss_chars"),
        F.sha2("learn", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
