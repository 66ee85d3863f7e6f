"""Mixing sources to target weights.

Sources are the leaves of a tree (domain, language, source). A budget of tokens
flows down by the weights of the branches. A branch that can't use its share,
because it holds too few tokens, leaves the rest to its siblings; only what no
sibling can use goes back up to the siblings of its parent. Each source then
gives a prefix of its documents in a seeded order, and starts over in a new
epoch, in the same order, when its budget is larger than the source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprofile.llm.common import stored, text_of

#: Documents of one source are counted in this many steps of the seeded order.
STEPS = 1 << 16


def _weight(name: Column, weights: Mapping[str, float] | None) -> Column:
    """The weight of a branch by its name; 1 for names without one, never below 0."""
    if not weights:
        return F.lit(1.0)
    pairs = [F.lit(x) for key, value in weights.items() for x in (key, max(0.0, float(value)))]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.coalesce(name.cast("string"), F.lit(""))), F.lit(1.0))


def share_budget(leaves: DataFrame, tree: Sequence[str], budget: float,
                 weights: Mapping[str, Mapping[str, float]], epochs: int) -> DataFrame:
    """The tree's leaves with ``budget`` in tokens; ``leaves`` has its columns and ``tokens``.

    Within a parent, children are sorted by the tokens that they can give for
    each unit of weight. Those that run out give all they have, the others share
    the rest by weight. ``budget`` counts tokens, or is a share of all tokens
    when at most 1. What lies below a branch of weight 0 can't be used by anyone
    and doesn't count as tokens that its parents can give.
    """
    usable = F.lit(True)
    for name in tree:
        usable &= _weight(F.col(name), weights.get(name)) > 0
    leaves = leaves.withColumn("usable", F.when(usable, F.col("tokens")).otherwise(0))
    nodes = None
    for depth, last in enumerate(tree):
        level, above = list(tree[:depth + 1]), list(tree[:depth])
        # One row for each branch from here on, however many documents it holds.
        kids = leaves.groupBy(*level).agg(F.sum("tokens").cast("double").alias("tokens"),
                                          (F.sum("usable").cast("double") * epochs).alias("room"))
        kids = kids.withColumn("weight", _weight(F.col(last), weights.get(last)))
        if nodes is None:
            total = F.sum("tokens").over(Window.partitionBy(F.lit(1))) * budget if budget <= 1 else F.lit(float(budget))
            kids = kids.withColumn("budget", total)
        else:
            kids = join_same(kids, nodes, above)
        order = Window.partitionBy(*above or [F.lit(1)]).orderBy(
            F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0), last)
        used = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        # Tokens for each unit of weight if all children before this one run out. It rises up to the
        # first child that doesn't, and falls after it, so the largest one is what the others get.
        rate = F.when(sharing > 0, (F.col("budget") - used) / sharing)
        kids = kids.withColumn("rate", rate)
        fair = F.coalesce(F.max("rate").over(Window.partitionBy(*above or [F.lit(1)])), F.lit(0.0)) * F.col("weight")
        nodes = kids.select(*level, F.greatest(F.lit(0.0), F.least("room", fair)).alias("budget"))
    return nodes


def mix(documents: DataFrame, tree: Mapping[str, Column], budget: float,
        weights: Mapping[str, Mapping[str, float]] | None = None, epochs: int = 4, seed: int = 0,
        text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document with the tokens taken from it, as ``doc`` (its columns) and more.

    ``tree`` names the levels from the root down and how each is read from a
    row; ``weights`` gives each level's weights by branch name (1 if missing).
    ``budget`` is the number of tokens wanted, or a share of all tokens when at
    most 1. Tokens are words between white space. Null level values form a
    branch of their own. No source is used more than ``epochs`` times.

    Returns ``doc``, the levels, ``n_tokens``, ``epochs`` (how often the document
    is taken whole) and ``tokens_taken`` (over all epochs). Where a budget ends
    inside a document, only its first tokens are taken in that last epoch, so
    the ``tokens_taken`` of a source add up to its budget. Empty texts give nothing.
    """
    levels = list(tree)
    place = F.xxhash64(F.lit(seed), F.col("doc")[doc_id], F.col("doc")[text])
    rows = documents.select(
        F.struct(*[documents[c] for c in documents.columns]).alias("doc"),
        *[value.alias(name) for name, value in tree.items()],
        F.regexp_count(text_of(documents, text), F.lit(r"\S+")).cast("long").alias("n_tokens"))
    rows = rows.withColumn("step", F.pmod(place, F.lit(STEPS)).cast("int"))
    steps = stored(rows.groupBy(*levels, "step").agg(F.sum("n_tokens").alias("tokens")), "steps")
    leaves = steps.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    shares = join_same(leaves, share_budget(leaves, levels, budget, weights or {}, epochs), levels)
    size = F.greatest("tokens", F.lit(1))
    shares = shares.select(*levels, F.floor(F.round("budget") / size).alias("whole"),
                           F.pmod(F.round("budget").cast("long"), size).alias("rest"))

    # The step of the seeded order in which each source's last epoch ends.
    begins = F.coalesce(F.sum("tokens").over(Window.partitionBy(*levels).orderBy("step").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    ends = join_same(steps.withColumn("begins", begins), shares, levels).filter("begins + tokens > rest")
    ends = ends.groupBy(*levels, "whole", "rest").agg(F.min(F.struct("step", "begins")).alias("end"))
    marked = join_same(rows, stored(ends, "ends"), levels, "left")
    kept = [F.col("doc"), *levels, "n_tokens"]
    before = (F.col("step") < F.col("end.step")).cast("long")
    clear = marked.filter("end is null or step != end.step").select(
        *kept, F.coalesce(F.col("whole") + before, F.lit(0)).alias("epochs"))
    clear = clear.withColumn("tokens_taken", F.col("epochs") * F.col("n_tokens"))
    # Only documents in that one step are put in order one by one.
    earlier = F.coalesce(F.sum("n_tokens").over(Window.partitionBy(*levels).orderBy(
        place, F.col("doc")[doc_id]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("n_tokens"), F.col("rest") - F.col("end.begins") - F.col("earlier")))
    edge = marked.filter("step = end.step").withColumn("earlier", earlier).withColumn("part", part).select(
        *kept, (F.col("whole") + ((F.col("part") == F.col("n_tokens")) & (F.col("part") > 0)).cast("long"))
        .alias("epochs"), (F.col("whole") * F.col("n_tokens") + F.col("part")).alias("tokens_taken"))
    return clear.unionByName(edge)


def join_same(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """A join on ``columns`` in which nulls are equal."""
    right = right.select(*[F.col(c).alias(f"_{c}") for c in columns],
                         *[c for c in right.columns if c not in columns])
    return left.join(right, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], how).drop(
        *[f"_{c}" for c in columns])
