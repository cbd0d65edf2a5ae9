"""Turns logged conversations into training texts, without the snapshots that longer logs repeat.

A chat service often logs a conversation anew after every turn. Each turn of a conversation gets a hash of all
turns up to it; a conversation whose last hash occurs inside another one is a snapshot of it and goes. Of equal
conversations the one with the smallest id stays.

Turns are ordered by number, equal numbers by role and text hash; rows repeated as a whole count once. A null
role reads `unknown`, a null text is empty, and rows without a conversation id belong to none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    turns = conversations.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("unknown")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    ).where("id IS NOT NULL")
    # Two independent hashes of 64 bits each stand for the content.
    return turns.withColumn("x", F.xxhash64("role", "text")).withColumn("y", F.xxhash64("text", F.lit(1), "role"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """`id`, `n_turns` and `n_logs` (equal conversations) of those that no other conversation begins with."""
    order = Window.partitionBy("id").orderBy("turn", "x", "y")
    placed = (
        turns.select("id", "turn", "x", "y").distinct().withColumn("place", F.row_number().over(order)).withColumn("last", F.lead("place").over(order).isNull())
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = placed.select(
        "id", "place", "last", F.bit_xor(F.xxhash64("place", "x", "y")).over(so_far).alias("x"), F.bit_xor(F.xxhash64("y", "place", "x")).over(so_far).alias("y")
    )
    whole = prefixes.where("last").groupBy("place", "x", "y").agg(F.min("id").alias("id"), F.count("*").alias("n_logs"))
    inner = prefixes.where("NOT last").select("place", "x", "y").distinct()
    return whole.join(inner, ["place", "x", "y"], "left_anti").select("id", F.col("place").alias("n_turns"), "n_logs")


def format_conversations(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One text for every maximal conversation: each turn between `<|im_start|>` with its role and `<|im_end|>`.

    A space breaks up such markers inside a role or a turn. Returns `id_column`, `n_turns`, `n_logs` and `text`.
    """
    turns = _turns(conversations, id_column, turn_column, role_column, text_column)
    role, text = (F.regexp_replace(c, r"<\|im_(start|end)\|>", "< |im_$1|>") for c in ("role", "text"))
    rendered = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))
    kept = turns.join(maximal_conversations(turns), "id").select("id", "n_turns", "n_logs", F.struct("turn", "x", "y", rendered.alias("text")).alias("piece")).distinct()
    pieces = F.array_sort(F.collect_list("piece"))
    texts = kept.groupBy("id").agg(F.first("n_turns").cast("long").alias("n_turns"), F.first("n_logs").alias("n_logs"), F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))
    return texts.withColumnRenamed("id", id_column)
