"""Mix sources to target weights, by budgets that run down a tree such as domain, language, source.

A token budget starts at the root.  Every node passes its budget on to its
children by weight, but never more than a child can supply, which is its
tokens times the permitted epochs.  What a child can't take goes to its
siblings first; only when all of them are full does it reach the siblings of
their parent.  A leaf then takes whole epochs of its documents, and from the
last, seeded epoch as many documents as the rest of its budget covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerline.llm.store import saved

SLOT_BITS = 8


def divide(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget`` to ``nodes`` (``given``: the parent's budget, ``weight``, ``supply``).

    Children share the parent's budget by weight; those whose share exceeds
    their supply are filled, and the others share what is left.  In order of
    supply for weight the filled ones come first, so running sums suffice.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), "name")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    # The budget for a unit of weight, if all children before this one are full.
    rate = (F.col("given") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    fits = nodes.withColumn("rate", rate).withColumn("open", F.col("rate") * F.col("weight") < F.col("supply"))
    first = F.min(F.when(F.col("open"), F.struct(F.col("supply") / F.col("weight"), F.col("name"), F.col("rate").alias("rate")))).over(
        Window.partitionBy(*parent))["rate"]
    return fits.withColumn("level", first).withColumn(
        "budget", F.when(F.col("level").isNull(), F.col("supply")).otherwise(
            F.least(F.col("supply"), F.greatest(F.col("level"), F.lit(0.0)) * F.col("weight")))).drop("rate", "open", "level")


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float | None,
            epochs: int) -> DataFrame:
    """``levels`` and ``budget`` for every leaf in ``leaves`` (``levels``, ``tokens``).

    ``weights`` gives a weight to each value of a level; a value that isn't
    listed has weight 1, and one of weight 0 gets nothing.  ``total`` is by
    default the tokens of all leaves, and at most what they can supply.
    """
    def weight(level: str) -> Column:
        out = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            out = F.when(F.col(level) == value, F.lit(float(w))).otherwise(out)
        return out

    wanted = leaves
    for level in levels:
        wanted = wanted.where(weight(level) > 0)
    supply = wanted.select(*levels, (F.col("tokens") * float(epochs)).alias("supply"))
    whole = leaves.agg(F.coalesce(F.lit(total).cast("double"), F.sum("tokens").cast("double")).alias("given"))
    given = whole
    for depth, level in enumerate(levels):
        above, here = levels[:depth], levels[:depth + 1]
        nodes = supply.groupBy(*here).agg(F.sum("supply").alias("supply")).withColumn(
            "weight", weight(level)).withColumn("name", F.col(level))
        nodes = nodes.join(given, above) if above else nodes.join(F.broadcast(given))  # one row: the root
        given = divide(nodes, above or [F.lit(0)]).select(*here, F.col("budget").alias("given"))
    return given.withColumnRenamed("given", "budget")


def unkeyed(docs: DataFrame, key: str) -> Column:
    """What tells rows of ``docs`` with a NULL key apart: a hash of all they hold; NULL for rows with a key."""
    return F.when(docs[key].isNull(), F.sha2(F.to_json(F.struct(*[docs[f"`{c}`"] for c in docs.columns])), 256))


def plan(docs: DataFrame, key: str, levels: dict[str, Column], tokens: Column, weights: dict[str, dict[str, float]],
         total: float | None = None, epochs: int = 4, seed: int = 0) -> DataFrame:
    """How often each document is used: ``key``, the levels, ``tokens`` and ``copies`` (0: not used).

    ``levels`` names each level of the tree and says how to compute it; NULL
    is a value of its own, written as an empty string.  Documents without
    tokens cost nothing and are never used.  The order within an epoch
    depends on ``seed`` and the key, and ties (repeated rows) are broken by
    token count, then at random.  The document that crosses the budget is used.
    """
    return _copies(docs, key, levels, tokens, weights, total, epochs, seed).select(
        F.col("key").alias(key), *levels, "tokens", "copies")


def _copies(docs: DataFrame, key: str, levels: dict[str, Column], tokens: Column, weights: dict[str, dict[str, float]],
            total: float | None = None, epochs: int = 4, seed: int = 0) -> DataFrame:
    """The plan with ``key`` and ``unkeyed``, which together name a row."""
    names = list(levels)
    leaf = saved(docs.select(F.col(key).alias("key"), unkeyed(docs, key).alias("unkeyed"), tokens.cast("long").alias("tokens"), *[
        F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()]), "mixing-documents")
    sums = saved(leaf.groupBy(*names).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mixing-leaves")
    share = saved(budgets(sums, names, weights, total, epochs).join(sums.withColumnRenamed("tokens", "size"), names)
                  .withColumn("full", F.floor(F.col("budget") / F.col("size") + 1e-9))
                  .select(*names, "full", (F.col("budget") - F.col("full") * F.col("size")).alias("rest")),
                  "mixing-budgets")
    # A leaf may hold a large part of all rows, so its order is cut into slots:
    # sums of slots say where each slot begins, and only a slot is sorted at once.
    placed = leaf.join(share, names, "left").withColumn(
        "order", F.xxhash64("key", "unkeyed", F.coalesce("full", F.lit(0)), F.lit(seed))).withColumn(
            "slot", F.shiftrightunsigned("order", 64 - SLOT_BITS).cast("int"))
    placed = placed.withColumn("order", F.struct("order", "tokens"))
    slots = placed.groupBy(*names, "slot").agg(F.sum("tokens").alias("slot_tokens"))
    begins = slots.withColumn("begins", F.sum("slot_tokens").over(
        Window.partitionBy(*names).orderBy("slot")) - F.col("slot_tokens")).drop("slot_tokens")
    within = Window.partitionBy(*names, "slot").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    spent = placed.withColumn("before", F.sum("tokens").over(within) - F.col("tokens")).join(begins, [*names, "slot"])
    last = (F.col("begins") + F.col("before") < F.col("rest")).cast("int")
    copies = F.when(F.col("tokens") > 0, F.coalesce(F.col("full") + last, F.lit(0))).otherwise(0)
    return spent.select("key", "unkeyed", *names, "tokens", copies.cast("int").alias("copies"))


def mix(docs: DataFrame, key: str, levels: dict[str, Column], tokens: Column, weights: dict[str, dict[str, float]],
        **options) -> DataFrame:
    """The rows of ``docs`` as often as the plan uses them, with ``epoch`` counted from 0.

    Rows with a NULL key are told apart by what they hold.
    """
    used = _copies(docs, key, levels, tokens, weights, **options).where("copies > 0").groupBy(
        F.col("key").alias("used"), F.col("unkeyed").alias("used_unkeyed")).agg(F.max("copies").alias("copies"))
    same = docs[key].eqNullSafe(used["used"]) & unkeyed(docs, key).eqNullSafe(used["used_unkeyed"])
    return docs.join(used, same).select(
        *[docs[f"`{c}`"] for c in docs.columns if c != "epoch"],
        F.explode(F.sequence(F.lit(0), used["copies"] - 1)).alias("epoch"))
