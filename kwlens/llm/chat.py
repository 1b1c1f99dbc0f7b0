"""Chat formatting: conversations as one marked-up string with a loss mask.

Each run of turns by one role becomes a block ``<|im_start|>role\\n...<|im_end|>\\n``. Texts of
adjacent turns by the same role share a block, parted by ``<|im_sep|>``. Control strings inside
texts are escaped so that the output can always be read back turn by turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlens.llm.text import whole

START, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(
    turns: DataFrame,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    loss_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv``, ``formatted`` and ``segments``.

    ``segments`` cuts ``formatted`` into consecutive pieces, each with ``text`` and ``loss``;
    the loss covers the texts of ``loss_role`` and nothing else. Turns are ordered by ``turn``,
    nulls first, then by role and text, so repeated turn numbers have one order; repeated rows
    stay repeated. A null role or text counts as empty, rows with a null conversation id form a
    conversation, other columns are ignored, and no rows give no rows.
    """
    ordered = turns.groupBy(F.col(conv).alias("conv")).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col(turn).alias("turn"), whole(role).alias("role"), whole(text).alias("text")))
        ).alias("turns")
    )
    # Where a run of one role begins; each run takes its texts up to the next beginning.
    begins = ordered.select(
        "conv",
        "turns",
        F.filter(
            F.sequence(F.lit(1), F.size("turns")),
            lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]),
        ).alias("begins"),
    )
    runs = begins.select(
        "conv",
        F.transform(
            "begins",
            lambda b, i: F.struct(
                F.get("turns", b - 1)["role"].alias("role"),
                F.transform(
                    F.slice("turns", b, F.coalesce(F.get("begins", i + 1), F.size("turns") + 1) - b),
                    lambda t: t["text"],
                ).alias("texts"),
            ),
        ).alias("runs"),
    )

    def piece(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def block(run: Column) -> Column:
        no = F.lit(False)
        texts = F.transform(
            run["texts"],
            lambda t, i: F.array(
                piece(F.when(i == 0, F.lit("")).otherwise(F.lit(PART)), no),
                piece(escape(t), run["role"] == loss_role),
            ),
        )
        head = F.concat(F.lit(START), F.url_encode(run["role"]), F.lit("\n"))
        return F.concat(F.array(piece(head, no)), F.flatten(texts), F.array(piece(F.lit(END), no)))

    segments = runs.select("conv", F.flatten(F.transform("runs", block)).alias("segments"))
    return segments.select(
        F.col("conv").alias(conv),
        F.array_join(F.col("segments")["text"], "").alias("formatted"),
        "segments",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of structs of ``role`` and ``text``."""

    def turns_of(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        body = F.substring(
            block, F.length(head) + 2, F.length(block) - F.length(head) - F.lit(1 + len(END))
        )
        return F.transform(
            F.split(body, r"<\|im_sep\|>"),
            lambda t: F.struct(F.url_decode(head).alias("role"), unescape(t).alias("text")),
        )

    blocks = F.split(formatted, r"<\|im_start\|>")
    return F.flatten(F.transform(F.filter(blocks, lambda b: b != ""), turns_of))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and give lengths and hashes of what was read.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the text under the loss
    mask. Two pipelines that agree on these columns train on the same text.
    """
    read = format_conversations(turns).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("loss_text"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
