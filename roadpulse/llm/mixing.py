"""Mixing sources to target weights over a tree such as domain, language and source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.storage import stored

SLICES = 4096
NAMELESS = "(none)"


def count_words(text: str) -> Column:
    """Number of words, the runs of anything but ASCII white space; null texts have none.

    Each word becomes one letter and the letters are counted: ``regexp_count``
    would hold a list of all words of a text in memory.
    """
    letters = F.regexp_replace(F.col(text), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.coalesce(F.length(F.translate(letters, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """Weight of a node by its name; 1 where none is given."""
    chosen = [F.when(F.col(level) == name, F.lit(float(weight))) for name, weight in weights.items()]
    return F.coalesce(*chosen, F.lit(1.0))


def node_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], budget: Column) -> DataFrame:
    """Divide ``budget`` tokens over the leaves of a tree.

    ``leaves`` has one column for each level of the tree, in the order of
    ``weights``, and ``capacity``, the tokens that a leaf can give.  From the
    root down, each node's budget goes to its children in proportion to
    their weights.  A child that can't use its share, with all that lies
    below it, gets what it can use, and its siblings get the rest in
    proportion.  So a shortage is made up by siblings first, and reaches
    other branches only where a whole branch falls short.  Returns the
    leaves with ``budget``.
    """
    levels = list(weights)
    nodes = leaves.agg(F.sum("capacity").alias("capacity")).select(F.least(budget.cast("double"), "capacity").alias("given"))
    for depth, level in enumerate(levels, 1):
        path, above = levels[:depth], levels[: depth - 1]
        children = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights[level])).where("weight > 0")
        children = children.join(nodes, above) if above else children.join(F.broadcast(nodes))
        siblings = Window.partitionBy(*above)
        smaller = siblings.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
        nodes = (
            children.withColumn("used", F.coalesce(F.sum("capacity").over(smaller), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(smaller), F.lit(0.0)))
            .withColumn("full", F.col("capacity") * F.col("open") <= F.col("weight") * (F.col("given") - F.col("used")))
            .withColumn("filled", F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings))
            .withColumn("wanting", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings))
            .withColumn("rate", (F.col("given") - F.col("filled")) / F.when(F.col("wanting") > 0, F.col("wanting")))
            .select(*path, F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * F.col("rate")).alias("given"))
        )
    return nodes.withColumnRenamed("given", "budget")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    share: float,
    max_epochs: int = 1,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Choose documents so that a tree of sources meets its target weights.

    ``levels`` names the tree's levels from the top, each with the column
    that gives a document's node; null nodes are one node of their own.
    ``weights`` may weigh nodes by level and name; others weigh 1.  The mix
    has ``share`` of all tokens (words), or fewer where the leaves can't give
    them in ``max_epochs`` passes.

    Each leaf gives whole passes over its documents and then, in the order
    of a seeded hash drawn anew for each pass, the longest prefix within its
    budget.  Returns the rows of ``docs`` with ``epoch`` (from 1), one row for
    each pass that takes the document.  Rows without a word are never taken;
    rows that repeat an id are taken together.

    The hash order is cut without sorting a leaf: tokens are summed by slices
    of the hash range, and only the slice where the budget ends is ordered.
    """
    names = list(levels)
    node = [F.coalesce(levels[name].cast("string"), F.lit(NAMELESS)).alias(name) for name in names]
    rows = stored(docs.select(F.col(id_col).alias("id"), *node, count_words(text_col).alias("tokens")).where("tokens > 0"), "sizes")
    leaves = stored(rows.groupBy(*names).agg(F.sum("tokens").cast("double").alias("tokens")), "leaves")
    wanted = F.lit(float(share)) * F.lit(leaves.agg(F.sum("tokens")).first()[0] or 0.0)
    capacities = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    budgets = node_budgets(capacities, {name: weights.get(name, {}) for name in names}, wanted)
    plan = leaves.join(budgets, names).select(
        *names, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("passes"), F.col("budget"), F.col("tokens").alias("all_tokens")
    )
    plan = stored(plan.withColumn("rest", F.greatest(F.lit(0.0), F.round(F.col("budget") - F.col("passes") * F.col("all_tokens"), 3))), "plan")

    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("passes") + 1, F.col("id")), 1)
    part = F.shiftrightunsigned("place", 63 - SLICES.bit_length() + 1)
    placed = rows.join(plan, names).withColumn("place", place).withColumn("part", part)
    order = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*names, "part").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
    parts = parts.withColumn("before", F.coalesce(F.sum("held").over(order), F.lit(0)))
    last = stored(parts.where("before <= rest and before + held > rest").select(*names, "part", "before"), "last-slices")
    within = Window.partitionBy(*names).orderBy("place", "id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    reached = placed.join(last, [*names, "part"]).withColumn("sum", F.col("before") + F.sum("tokens").over(within))
    ends = reached.groupBy(*names).agg(
        F.max(F.when(F.col("sum") <= F.col("rest"), F.struct("place", "id"))).alias("end"), F.first("part").alias("last_part")
    )
    plan = stored(plan.join(ends, names, "left").select(*names, "passes", "end", "last_part"), "mix")

    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), *node, count_words(text_col).alias("tokens")).where("tokens > 0")
    at = F.struct(F.col("place"), F.col("id"))
    in_prefix = F.coalesce(F.col("last_part").isNull() | (F.col("part") < F.col("last_part")) | ((F.col("part") == F.col("last_part")) & (at <= F.col("end"))), F.lit(False))
    times = (F.col("passes") + in_prefix.cast("int")).cast("int")
    taken = (
        packed.join(plan, names)
        .withColumn("place", place)
        .withColumn("part", part)
        .withColumn("times", times)
        .where("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "times")).alias("pass"))
    )
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name != "epoch"]
    return taken.select(*kept, F.col("pass").alias("epoch"))
