"""Preference examples: what two conversations share as prompt, and how each goes on.

A chosen and a rejected conversation are compared turn by turn.  Their longest
common beginning is rendered once as the prompt; the rest of each is a completion,
with a mask that says which characters a model is trained on: those of the
assistant, not role headers and not what users say.

Turns are compared as rows and only rendered text is gathered, one conversation at
a time, so a first turn that many conversations share needs no care.

Results for odd input: null roles and texts count as empty; turns repeated under one
number follow each other by role and text; a pair with only one side has an empty prompt
and an empty completion for the missing side; identical sides have an empty completion
each; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """Turns (``role, text``) as one string, each under a header with its role."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t["role"]), t["text"], F.lit("\n"))), "")


def trained(turns: Column) -> Column:
    """Where the assistant's texts stand in the rendered turns: an array of ``start, end`` in characters."""

    def step(done: Column, t: Column) -> Column:
        start = done["at"] + F.char_length(header(t["role"]))
        end = start + F.char_length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(F.when(t["role"] == ASSISTANT, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"), (end + 1).alias("at"))

    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(turns, F.struct(none.alias("spans"), F.lit(0).alias("at")), step, lambda done: done["spans"])


def preference_examples(turns: DataFrame) -> DataFrame:
    """One row for each pair in ``turns`` (``pair_id, chosen, turn, role, text``; ``chosen`` tells the two sides apart).

    Returns ``pair_id, prompt, shared_turns``, the completions ``chosen`` and
    ``rejected``, and the spans to train on in each, ``chosen_mask`` and ``rejected_mask``.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = turns.groupBy("pair_id").agg(*[F.sort_array(F.collect_list(F.when(F.col("chosen") == side, said))).alias(name) for name, side in (("a", True), ("b", False))])
    differs = F.filter(F.sequence(F.lit(1), F.greatest(F.size("a"), F.size("b")) + 1), lambda i: ~F.get("a", i - 1).eqNullSafe(F.get("b", i - 1)) | (i > F.size("a")))
    split = sides.withColumn("shared_turns", F.element_at(differs, 1) - 1)
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.size(side))
    return split.select(
        "pair_id", rendered(F.slice("a", F.lit(1), F.col("shared_turns"))).alias("prompt"), "shared_turns",
        *[f(rest(side)).alias(name + suffix) for side, name in (("a", "chosen"), ("b", "rejected")) for f, suffix in ((rendered, ""), (trained, "_mask"))],
    )
