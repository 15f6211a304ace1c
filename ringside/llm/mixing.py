"""Mixing of sources to target weights over a tree of domain, language and source.

A token budget is handed down the tree by weight. A branch that has too little
passes its shortage to its siblings, and only what a whole branch cannot supply
goes back up to the siblings of its parent. Each leaf then takes a prefix of its
documents in a seeded random order, an epoch; a leaf whose budget exceeds its
size goes through several epochs, each in an order of its own.

All steps are grouped sums and windows over small summaries. The documents of a
large source are dealt into buckets of the random order, so that only the one
bucket in which its budget ends has to be sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm import tokens
from ringside.session import stored

#: Levels of the tree, from the root down.
LEVELS = ["domain", "lang", "source"]
BUCKET_BITS = 12
#: Cut-offs of up to this many leaves are broadcast; more are joined.
BROADCAST_LEAVES = 100_000


def _share(rows: DataFrame, parents: list[str]) -> DataFrame:
    """``rows`` with ``budget``: the parent's, by weight, up to what each row can supply.

    Rows that fill up first give the rest of the budget to the others. In order
    of supply per weight, the fair level per unit of weight is highest at the
    first row that does not fill up.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("supply") / F.col("weight"), *LEVELS[:len(parents) + 1])
    above = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (rows.withColumn("level", (F.col("total") - above) / open_weight))
    fair = F.max("level").over(Window.partitionBy(*parents))
    return level.withColumn("budget", F.least("supply", F.col("weight") * fair)).drop("level", "total")


def leaf_budgets(leaves: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]],
                 epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the tokens each may give.

    ``weights`` has, per level, the weight of some values; others weigh 1. A
    weight of 0 or less is left out entirely.
    """
    supply = leaves
    for level in LEVELS:
        known = weights.get(level, {})
        table = F.create_map(*[F.lit(x) for pair in known.items() for x in (pair[0], float(pair[1]))]) if known else None
        weight = F.coalesce(F.element_at(table, F.col(level)), F.lit(1.0)) if known else F.lit(1.0)
        supply = supply.withColumn(f"{level}_weight", weight).where(F.col(f"{level}_weight") > 0)
    supply = supply.withColumn("supply", F.col("tokens") * F.lit(float(epochs)))

    parents: list[str] = []
    given = None
    for level in LEVELS:
        here = [*parents, level]
        rows = (supply.groupBy(*here).agg(F.sum("supply").alias("supply"),
                                          F.first(f"{level}_weight").alias("weight"))
                .where("supply > 0"))
        rows = rows.withColumn("total", F.lit(float(budget))) if given is None else rows.join(given, parents)
        given = _share(rows, parents).select(*here, F.col("budget").alias("total"))
        parents = here
    return leaves.join(given, LEVELS).withColumnRenamed("total", "budget")


def _order(seed: int, epoch: Column) -> Column:
    """A document's place in the random order of an epoch, from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), epoch.cast("long")), 2)


def mix_sources(docs: DataFrame, domain: Column, tokenizer: str, budget_share: float = 0.5,
                weights: Mapping[str, Mapping[str, float]] | None = None, epochs: int = 1,
                seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``, how often each document is taken into the mixture.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; its other
    columns stay. ``domain`` gives a document's domain as a string. The budget is
    ``budget_share`` of all tokens, counted with the vocabulary file ``tokenizer``.
    ``epochs`` bounds how often a document can be taken.

    A leaf never exceeds its budget; it falls short by less than the next
    document. Null languages, sources and domains count as the value
    ``(none)``. Null and empty texts have no tokens and are taken with the
    documents around them in the order; a leaf of such texts only gives none. A
    column named ``copies`` is replaced. Rows with the same doc_id in the same
    leaf have the same place in the order and are taken together. An empty table
    gives an empty result.
    """
    keys = {level: F.coalesce(column, F.lit("(none)")) for level, column in
            zip(LEVELS, (domain, F.col("lang"), F.col("source")))}
    leaf = F.to_json(F.array(*keys.values()))
    rows = stored(tokens.counted(docs.select("doc_id", *[c.alias(k) for k, c in keys.items()], leaf.alias("leaf"),
                                             "text"), tokenizer), "mix-rows")
    leaves = rows.groupBy("leaf", *LEVELS).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0

    budgets = leaf_budgets(leaves, total * budget_share, weights or {}, epochs)
    whole = F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(epochs))
    plan = stored(budgets.where("tokens > 0").withColumn("whole", whole)
                  .select("leaf", "whole", (F.col("budget") - F.col("whole") * F.col("tokens")).alias("rest")),
                  "mix-plan")
    few = plan.count() <= BROADCAST_LEAVES
    small = F.broadcast if few else (lambda df: df)

    placed = (rows.join(small(plan), "leaf").withColumn("place", _order(seed, F.col("whole")))
              .withColumn("bucket", F.shiftright("place", 62 - BUCKET_BITS)))
    running = Window.partitionBy("leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ends = (placed.groupBy("leaf", "bucket", "rest").agg(F.sum("tokens").alias("n"))
            .withColumn("upto", F.sum("n").over(running)).where("upto > rest")
            .groupBy("leaf").agg(F.min("bucket").alias("bucket"), F.min("upto").alias("upto"),
                                 F.min_by("n", "bucket").alias("n"))
            .select("leaf", "bucket", (F.col("upto") - F.col("n")).alias("before")))
    inside = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cut = (placed.join(small(ends), ["leaf", "bucket"])
           .withColumn("upto", F.col("before") + F.sum("tokens").over(inside))
           .where("upto > rest").groupBy("leaf").agg(F.min("place").alias("cut")))
    cuts = stored(plan.join(cut, "leaf", "left").select("leaf", "whole", "cut"), "mix-cuts")

    limits = small(cuts.toDF("_mix_leaf", "_mix_whole", "_mix_cut"))
    out = docs.withColumn("_mix_leaf", leaf).join(limits, "_mix_leaf", "left")
    partial = F.col("_mix_cut").isNull() | (_order(seed, F.col("_mix_whole")) < F.col("_mix_cut"))
    copies = F.least(F.col("_mix_whole") + F.when(partial, 1).otherwise(0), F.lit(epochs))
    return (out.withColumn("copies", F.coalesce(copies, F.lit(0)).cast("int"))
            .select(*[c for c in docs.columns if c != "copies"], "copies"))
