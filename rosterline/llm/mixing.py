"""Select documents so that sources reach target shares of the tokens.

Shares are set on a tree of columns, such as domain, language and source. The
token budget goes down the tree: siblings share their parent's budget by
weight, and what one cannot supply goes to its siblings before any of it
returns to the level above. Each leaf then repeats whole epochs of its
documents and ends with a prefix of one more, in an order drawn from the seed
and the epoch. The document that crosses the budget is the last one taken.

The leaf tables are as small as the tree. Prefixes are found by summing tokens
over slices of the order, so that no task sees more than a slice of a leaf.

Cases: null levels form a node named ''. A weight of zero or less takes nothing.
Documents without words are never taken. Rows that repeat a ``doc_id`` are separate
documents with the same place in the order. Empty tables give empty results.
Extra columns pass through, but for one named ``epoch``, which is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.corpus import stored, unused_name

SLICE_BITS = 12


def token_count(text: Column) -> Column:
    """Words between white space."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, r"[ \t-\r]+"))).cast("bigint")


def share_out(siblings: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split ``budget`` of each parent among its children by ``weight``, none above its ``capacity``.

    Ordered by capacity for their weight, the children that fill up come first;
    the rest share what these leave, in proportion to weight.
    """
    family = Window.partitionBy(*parent)
    ranked = family.orderBy(F.col("capacity") / F.col("weight"), name)
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.col("budget") - earlier("capacity")) / (F.sum("weight").over(family) - earlier("weight"))
    full = siblings.where("weight > 0").withColumn("full", F.col("capacity") / F.col("weight") <= level)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(family), F.lit(0.0))
    share = F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    return full.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(left * share))


def weight_of(name: str, weights: dict[str, dict[str, float]]) -> Column:
    """Weight of a node by its value at the level ``name``; 1 where none is given."""
    weight = F.lit(1.0)
    for value, given in weights.get(name, {}).items():
        weight = F.when(F.col(name) == value, float(given)).otherwise(weight)
    return weight


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], target: float) -> DataFrame:
    """``budget`` tokens for every leaf; ``leaves`` has the level columns, ``tokens`` and ``capacity``."""
    budgets = None
    for depth, name in enumerate(levels):
        parent = levels[:depth]
        nodes = leaves.groupBy(*parent, name).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", weight_of(name, weights))
        known = nodes.join(budgets, parent) if parent else nodes.withColumn("budget", F.lit(float(target)))
        budgets = share_out(known, parent, name).select(*parent, name, "budget")
    return budgets


def place(seed: int, epoch: Column) -> Column:
    """Place of a document in the order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("bigint"), F.col("doc_id"))


def leaf_cuts(counted: DataFrame, levels: list[str], weights: dict, target_share: float, max_epochs: int, seed: int) -> DataFrame:
    """Per leaf: ``epochs`` taken whole, and the last place and id taken of the next one."""
    leaves = counted.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("tokens"))
    wanted = F.least(F.lit(1.0), *[weight_of(name, weights) for name in levels]) > 0
    capacity = F.when(wanted, F.col("tokens") * max_epochs).otherwise(0.0)  # else parents get a budget that no child may spend
    leaves = stored(leaves.withColumn("capacity", capacity).where("tokens > 0"), "mixing")
    target = (leaves.agg(F.sum("tokens")).first()[0] or 0.0) * target_share
    budgets = leaves.join(leaf_budgets(leaves, levels, weights, target), levels)
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = stored(budgets.select(*levels, epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("rest")), "mixing")

    ordered = counted.join(plan.where("rest >= 1"), levels).withColumn("at", place(seed, F.col("epochs")))
    ordered = ordered.withColumn("slice", F.shiftright("at", 64 - SLICE_BITS))
    slices = ordered.groupBy(*levels, "slice").agg(F.sum("tokens").alias("in_slice"), F.first("rest").alias("rest"))
    before = F.sum("in_slice").over(Window.partitionBy(*levels).orderBy("slice")) - F.col("in_slice")
    cut = slices.withColumn("before", before).where("before < rest and before + in_slice >= rest")
    last = ordered.drop("rest").join(cut.select(*levels, "slice", "rest", "before"), [*levels, "slice"])
    running = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("at", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    taken = last.where("tokens > 0").withColumn("sum", F.col("before") + F.coalesce(running, F.lit(0))).where("sum < rest")
    ends = taken.groupBy(*levels).agg(F.max(F.struct("at", "doc_id")).alias("last"))
    return stored(plan.join(ends, levels, "left").select(*levels, "epochs", "last"), "mixing")


def mix(
    docs: DataFrame,
    levels: dict[str, str],
    weights: dict[str, dict[str, float]] | None = None,
    target_share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 7,
) -> DataFrame:
    """The selected rows of ``docs``, once per epoch they are taken in, with the number ``epoch`` from 0.

    ``levels`` gives the tree from the top: a name and an SQL expression over
    ``docs`` for each level. ``weights`` gives weights by level and value;
    others weigh 1. The budget is ``target_share`` of all tokens, and no leaf
    is taken more than ``max_epochs`` times.
    """
    names = [unused_name(docs, f"level_{i}_{name}") for i, name in enumerate(levels)]
    keys = [F.coalesce(F.expr(value).cast("string"), F.lit("")).alias(n) for n, value in zip(names, levels.values())]
    by_name = {n: (weights or {}).get(name, {}) for n, name in zip(names, levels)}
    counted = stored(docs.select("doc_id", *keys, token_count(F.col("text")).alias("tokens")), "mixing")
    cuts = leaf_cuts(counted, names, by_name, target_share, max_epochs, seed)

    cut, times = unused_name(docs, "cut"), unused_name(docs, "times")
    cuts = cuts.select(*names, F.struct("epochs", "last").alias(cut))
    epochs = F.col(f"{cut}.epochs")
    here = F.struct(place(seed, epochs).alias("at"), "doc_id")
    copies = epochs + F.when(here <= F.col(f"{cut}.last"), 1).otherwise(0)
    rows = docs.select("*", *keys).join(cuts, names).withColumn(times, copies.cast("int"))
    taken = rows.where(F.col("text").rlike(r"[^ \t-\r]") & (F.col(times) > 0))
    each = F.explode(F.sequence(F.lit(0), F.col(times) - 1))
    return taken.select(*[c for c in docs.columns if c != "epoch"], each.alias("epoch"))
