"""Mixing documents of many sources to target weights.

Sources lie in a tree, such as domain, language and source. A token budget is
handed down from the root by weight. A source can give as many tokens as it
has in a number of epochs; what it can't give goes to its siblings first, and
only what all of them can't give goes to the branches beside them. Each source
then gives its documents in a seeded random order, epoch by epoch, up to its
budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.frames import matched, staged


@dataclass(frozen=True)
class Mixture:
    """``weights`` has a table of names and weights for each level of the tree; names not listed weigh 1.

    The budget is ``share`` of the tokens there are, and no document is taken
    more than ``epochs`` times.
    """

    levels: Sequence[str] = ("domain", "lang", "source")
    weights: Sequence[Mapping[str, float]] = field(default_factory=tuple)
    share: float = 1.0
    epochs: int = 2
    seed: int = 5


#: Hash ranges in which a source's tokens are summed before single documents are ordered.
RANGES = 4096


def _weight(mixture: Mixture, level: int) -> Column:
    listed = mixture.weights[level] if level < len(mixture.weights) else {}
    known = [F.lit(x) for pair in listed.items() for x in pair]
    own = F.create_map(*known)[F.col(mixture.levels[level]).cast("string")] if known else F.lit(None)
    return F.coalesce(own.cast("double"), F.lit(1.0))


def budgets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Tokens that each leaf of the tree gives: the levels, ``tokens`` and ``budget``.

    ``sizes`` has the ``tokens`` of each leaf. Siblings are filled evenly by
    weight until they are full: with children sorted by how soon that happens,
    the level that the rest reaches is the highest one that any prefix of full
    children leaves.
    """
    levels = list(mixture.levels)
    weighted = sizes
    for i in range(len(levels)):
        weighted = weighted.withColumn(f"weight_{i}", _weight(mixture, i))
    gives = F.when(F.least(*(F.col(f"weight_{i}") for i in range(len(levels)))) > 0, F.col("tokens") * mixture.epochs)
    leaves = staged(weighted.withColumn("most", F.coalesce(gives, F.lit(0)).cast("double")), "mixture-leaves")

    given = leaves.agg((F.sum("tokens") * mixture.share).alias("budget"))
    for i in range(len(levels)):
        above, own = levels[:i], levels[: i + 1]
        nodes = leaves.groupBy(*own).agg(F.sum("most").alias("most"), F.first(f"weight_{i}").alias("weight"))
        nodes = matched(nodes.filter("most > 0"), given, above)
        siblings = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        before = siblings.orderBy(F.col("most") / F.col("weight"), levels[i]).rowsBetween(Window.unboundedPreceding, -1)
        full = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
        reached = (F.col("budget") - full("most")) / (F.sum("weight").over(siblings) - full("weight"))
        nodes = nodes.withColumn("reached", reached).withColumn("level", F.max("reached").over(siblings))
        given = nodes.select(*own, F.least("most", F.col("weight") * F.col("level")).alias("budget"))
    return matched(leaves, given, levels, "left").select(
        *levels, "tokens", F.coalesce("budget", F.lit(0.0)).alias("budget")
    )


def _order(id_col: str, mixture: Mixture) -> Column:
    """A document's place in the last epoch of its source."""
    return F.xxhash64(F.col(id_col), F.lit(mixture.seed), F.col("whole_epochs"))


def mixture_cuts(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", tokens_col: str = "n_tokens") -> DataFrame:
    """How much of each leaf is taken: the levels, ``tokens``, ``budget``, ``whole_epochs`` and ``last``.

    A document is taken once for each of the ``whole_epochs``, and once more if
    its place in the next epoch is at most ``last``. Tokens are summed over
    ranges of places first; only documents of the range in which the budget
    ends are ordered one by one, so the size of a source doesn't matter.
    """
    levels = list(mixture.levels)
    rows = docs.select(F.col(id_col), *levels, F.coalesce(tokens_col, F.lit(0)).cast("long").alias("tokens"))
    leaves = budgets(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), mixture)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("long")
    leaves = leaves.withColumn("whole_epochs", whole)
    leaves = staged(leaves.withColumn("rest", F.col("budget") - F.col("whole_epochs") * F.col("tokens")), "mixture-budgets")

    wanted = leaves.filter("rest >= 1").select(*levels, "whole_epochs", "rest")
    placed = matched(rows, wanted, levels).select(*levels, "tokens", "rest", _order(id_col, mixture).alias("place"))
    placed = placed.withColumn("range", F.shiftright("place", 52))
    in_order = Window.partitionBy(*levels).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*levels, "range").agg(F.sum("tokens").alias("inside"), F.first("rest").alias("rest"))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("inside").over(in_order), F.lit(0)))
    edge = ranges.filter("before < rest and before + inside >= rest").select(*levels, "range", "before")
    close = matched(placed, edge, [*levels, "range"])
    earlier = Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    close = close.withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    last = close.filter("before < rest").groupBy(*levels).agg(F.max("place").alias("last"))
    cuts = matched(leaves, last, levels, "left").select(*levels, "tokens", "budget", "whole_epochs", "last")
    return staged(cuts, "mixture-cuts")  # a plain table, so Spark can broadcast it or split a large source in the join


def take_mixture(docs: DataFrame, cuts: DataFrame, mixture: Mixture, id_col: str = "doc_id") -> DataFrame:
    """The documents taken, with all their columns and the ``epoch`` (from 0) of each copy.

    A source gives whole documents, so it exceeds its budget by less than one.
    Rows with a null level belong to a source of their own; repeated rows
    share a place in the order and are taken together. A column ``epoch`` of
    ``docs`` is replaced.
    """
    levels = list(mixture.levels)
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col), *levels)
    cuts = cuts.select(*levels, "whole_epochs", "last")
    copies = F.col("whole_epochs") + F.when(_order(id_col, mixture) <= F.col("last"), 1).otherwise(0)
    taken = matched(rows, cuts, levels).select("document", copies.cast("int").alias("copies"))
    epoch = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c != "epoch"]
    return taken.filter("copies > 0").select("document", epoch).select(*kept, "epoch")
