"""Conversations as single training texts, built and read back with Spark expressions only.

Turns of one speaker in a row share one block:

    <|role|>user<|text|>first text<|next|>second text<|end|>

Control strings inside texts and roles get a backslash after their first character, also those of
other common templates (`[INST]`, `</s>`); one that already has backslashes there gets one more.
Taking one away restores the text exactly, and no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
_TAIL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """`text` with every control string broken by one more backslash."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_TAIL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_TAIL}", r"$1$2")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per `conv_id` of `turns` (conv_id, turn, role, text).

    `segments` is an array of (text, trained): joined, the texts are the formatted conversation;
    `trained` marks the loss mask, which holds the texts of `trained_role` and nothing else.

    Turns stand by `turn`, null first, ties by role, then text. A null role or text counts as
    empty; repeated rows are turns of their own; rows with a null conv_id form one conversation.
    Other columns are left out, an empty table gives no rows.
    """
    rows = turns.select(
        turns["conv_id"].alias("conv_id"),
        F.struct(
            turns["turn"].alias("turn"),
            F.coalesce(turns["role"], F.lit("")).alias("role"),
            F.coalesce(turns["text"], F.lit("")).alias("text"),
        ).alias("row"),
    )
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    role_at = lambda i: F.element_at("rows", i)["role"]
    opening = F.filter(
        F.sequence(F.lit(1), F.size("rows")),
        lambda i: F.when(i == 1, True).otherwise(role_at(i) != role_at(F.greatest(i - 1, F.lit(1)))),
    )
    bounds = ordered.withColumn("opening", F.concat(opening, F.array(F.size("rows") + 1)))
    blocks = F.transform(
        F.slice("opening", 1, F.size("opening") - 1),
        lambda first, k: F.struct(
            role_at(first).alias("role"),
            F.slice("rows", first, F.element_at("opening", k + 2) - first)["text"].alias("texts"),
        ),
    )

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def block_segments(block: Column) -> Column:
        head = F.concat(F.lit(ROLE), escape(block["role"]), F.lit(TEXT))
        texts = F.transform(
            block["texts"],
            lambda text, k: F.array(
                segment(F.when(k == 0, head).otherwise(F.lit(NEXT)), F.lit(False)),
                segment(escape(text), block["role"] == trained_role),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(END), F.lit(False))))

    merged = bounds.select("conv_id", blocks.alias("blocks"))
    return merged.select("conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))


def joined(segments: Column) -> Column:
    """The text of all `segments`."""
    return F.array_join(segments["text"], "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.split(formatted, r"<\|end\|>")

    def block_turns(block: Column) -> Column:
        halves = F.split(F.substring(block, len(ROLE) + 1, 2**31 - 1), r"<\|text\|>")
        return F.transform(
            F.split(halves[1], r"<\|next\|>"),
            lambda text: F.struct(unescape(halves[0]).alias("role"), unescape(text).alias("text")),
        )

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block_turns))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and give counts and digests of turns and loss mask."""
    texts = formatted.select(
        "conv_id",
        joined(F.col("segments")).alias("formatted"),
        # Unescaped one by one: at the seam of two texts, a control string may seem to stand.
        F.array_join(F.transform(F.filter("segments", lambda x: x["trained"]), lambda x: unescape(x["text"])), "").alias("loss"),
    )
    read = texts.select("*", read_turns(F.col("formatted")).alias("turns"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
