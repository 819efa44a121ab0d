"""Preference pairs of conversations, formatted for training.

A chosen and a rejected conversation usually share their first turns. These are
rendered once as the prompt; the rest of each becomes a completion whose
segments say whether they are to be learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(f"{CLOSE}\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(END))), "")


def _segments(turns: Column, learned_role: str) -> Column:
    """The text of the turns in pieces: marks and other roles are masked, what the learned role says is not."""
    def parts(t):
        own = t["role"] == learned_role
        return F.array(F.struct(_head(t).alias("text"), F.lit(False).alias("learn")),
                       F.struct(F.concat(t["text"], F.lit(END)).alias("text"), own.alias("learn")))

    return F.flatten(F.transform(turns, parts))


def preference_completions(turns: DataFrame, pair_col: str = "pair_id", side_col: str = "side", turn_col: str = "turn",
                           role_col: str = "role", text_col: str = "text", learned_role: str = "assistant") -> DataFrame:
    """``(pair_id, prompt_turns, prompt, chosen, rejected)``, one row per pair that has both sides.

    ``turns`` has one row per turn, its side being ``chosen`` or ``rejected``.
    ``prompt`` renders the longest common prefix of turns, equal in role and
    text. ``chosen`` and ``rejected`` are arrays of ``(text, learn)``; joined to the
    prompt, their texts give each whole conversation. If one side is a prefix of the other, or both
    are equal, its completion is empty. Turns are ordered by number, then role and text; a repeated
    row counts once. A null role is ``unknown``, a null text is empty, and rows without pair, side or turn are left
    out. Marks inside texts are broken up by a space.
    """
    clean = lambda c: F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(OPEN), F.lit("< |"))
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.nullif(clean(role_col), F.lit("")), F.lit("unknown")).alias("role"), clean(text_col).alias("text"))
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col(side_col) == name, turn))).alias(name)
    pairs = (turns.where(F.col(pair_col).isNotNull() & F.col(turn_col).isNotNull() & F.col(side_col).isin("chosen", "rejected"))
             .groupBy(F.col(pair_col).alias("pair_id")).agg(side("chosen"), side("rejected"))
             .where((F.size("chosen") > 0) & (F.size("rejected") > 0)))
    same = F.transform(F.arrays_zip("chosen", "rejected"), lambda p: F.coalesce(
        (p["chosen"]["role"] == p["rejected"]["role"]) & (p["chosen"]["text"] == p["rejected"]["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))
    rest = lambda name: _segments(F.slice(name, F.col("prompt_turns") + 1, F.size(name)), learned_role).alias(name)
    return pairs.select("pair_id", "prompt_turns", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
                        rest("chosen"), rest("rejected"))
