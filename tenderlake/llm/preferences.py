"""Training records from preferred and rejected conversations.

The turns with which both conversations begin are rendered once, as the
prompt.  What follows is rendered for each side as segments; only the
assistant's words are to be learned from, the rest is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's role and text in the order of its turns; repeated rows count once."""
    return (turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _segments(turns: Column) -> Column:
    """A header, the words and an end mark for each turn; ``learn`` marks an assistant's words and end."""
    def of_turn(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("user")), F.coalesce(turn["text"], F.lit(""))
        return F.array(F.struct(F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("text"), F.lit(False).alias("learn")),
                       F.struct(F.concat(text, F.lit("<|end|>\n")).alias("text"), (role == "assistant").alias("learn")))
    return F.flatten(F.transform(turns, of_turn))


def format_preferences(pairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, shared_turns, prompt, chosen, rejected) of each row of ``pairs``.

    ``pairs`` has ``chosen`` and ``rejected``, arrays of (role, text).  Equal
    conversations have an empty completion on both sides; a null conversation
    counts as one without turns, a null role as the user's, a null text as empty.
    """
    empty = F.array().cast(dict(pairs.dtypes)["chosen"])
    sides = pairs.select(key, F.coalesce("chosen", empty).alias("a"), F.coalesce("rejected", empty).alias("b"))
    differs = F.array_position(F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull() & x.eqNullSafe(y)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int")
    rest = {side: _segments(F.slice(side, F.col("shared") + 1, F.size(side))) for side in ("a", "b")}
    return sides.withColumn("shared", shared).select(
        key, F.col("shared").alias("shared_turns"),
        F.array_join(_segments(F.slice("a", 1, F.col("shared")))["text"], "").alias("prompt"),
        rest["a"].alias("chosen"), rest["b"].alias("rejected"))
