"""Mix sources to target sizes by entropy balancing.

Each source has a target number of words.  Among all ways to weigh its
documents that reach the target, the one nearest to taking every document once
(in relative entropy) has rates ``exp(tilt * words)``, with a single tilt for
each source; a rate never goes beyond the cap.  The tilts solve a convex problem
with one unknown for each source, by Newton steps over the counts of documents
by source and size.  Rates then become whole copies, so that the copies of each
source add up to its target.

Everything here is built from DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import WORD, stored, whole_text

#: Most documents of equal source and size that are ranked together when copies are handed out.
RANKED_ROWS = 20_000


def word_count(name: str = "text") -> Column:
    """Words of a whole text; 0 for a null text."""
    return F.regexp_count(whole_text(name), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """Append ``target`` to ``sources(source, source_size)``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times the total size.  A target stops at ``cap`` times its
    source's size; what is over goes to the other sources by weight.

    A source reaches its cap the sooner, the smaller its capped size is against
    its weight.  In that order the capped sources come first, so running sums
    tell for each source whether it is one of them.
    """
    everything = Window.partitionBy()
    position = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (position % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(cap)
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(share)
    ranked = sources.withColumn("weight", weight).withColumn("limit", limit).select(
        "*", ((total - before) / left * F.col("weight") >= F.col("limit")).alias("capped"), total.alias("total")
    )
    free = F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("limit"))).over(everything), F.lit(0.0))
    free_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("limit")).otherwise(free * F.col("weight") / free_weight)
    return ranked.withColumn("target", target).select(*sources.columns, "target")


def _rate(cap: float) -> Column:
    """Copies expected of a document: ``exp(tilt * size)``, at most ``cap``."""
    return F.least(F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(log(cap) + 1))), F.lit(float(cap)))


def balance(cells: DataFrame, targets: DataFrame, cap: float, tolerance: float = 1e-6, steps: int = 60) -> DataFrame:
    """``(source, source_size, target, tilt)``: the tilt with which each source's words reach its target.

    ``cells`` counts documents, ``n``, by ``source`` and ``size``.  Each pass sums
    words and their slope over all cells and moves every source one Newton step
    on, or half-way into the known bracket where a step would leave it.  Passes
    end when all sources are within ``tolerance`` of their targets.
    """
    aim = F.col("target") / F.col("source_size")
    state = targets.select(
        "*",
        F.lit(0.0).alias("tilt"),
        F.when(F.col("source_size") > 0, F.least(F.log(aim), F.lit(0.0))).otherwise(0.0).alias("low"),
        F.lit(log(cap)).alias("high"),
    )
    full = F.col("target") >= F.col("source_size") * cap * (1 - 1e-12)
    state = state.withColumn("tilt", F.when(full, F.col("high")).otherwise(F.col("tilt")))  # every document at the cap
    state = stored(state, "mixing")
    for _ in range(steps):
        rate = _rate(cap)
        words = F.sum(F.col("n") * F.col("size") * rate)
        slope = F.sum(F.when(rate < cap, F.col("n") * F.col("size") * F.col("size") * rate).otherwise(0.0))
        same = state["source"].eqNullSafe(cells["source"])
        sums = cells.join(state, same).groupBy(state["source"]).agg(words.alias("words"), slope.alias("slope"))
        over = F.col("words") - F.col("target")
        off = F.abs(over) > tolerance * F.col("target")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - over / F.when(F.col("slope") > 0, F.col("slope"))
        inside = (newton > low) & (newton < high)
        moved = F.when(off, F.when(inside, newton).otherwise((low + high) / 2)).otherwise(F.col("tilt"))
        after = state.join(sums.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        after = stored(
            after.select("source", "source_size", "target", moved.alias("tilt"), low.alias("low"), high.alias("high"),
                         (off & (high - low > 1e-15)).alias("off")), "mixing"
        )
        state = after.drop("off")
        if after.filter("off").isEmpty():
            break
    # Sums of doubles depend on the order of tasks in their last digits; rounding them off makes reruns agree.
    return state.select("source", "source_size", "target", F.round("tilt", 12).alias("tilt"))


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: int = 2
) -> DataFrame:
    """``(doc_id, source, size, source_size, target, rate, copies)`` of every document.

    ``copies`` is how often the mix takes the document, from 0 to ``cap``.  The
    copies of a source's documents are its expected copies, rounded along
    falling sizes, so that the words taken miss the target by about one document
    at most.  Among documents of equal source and size a hash of ``doc_id``
    decides, so reruns agree.  Documents without words count as size 0 and are
    taken once; rows that share a ``doc_id`` count as documents of their own.
    """
    sizes = stored(documents.select("doc_id", "source", word_count().alias("size")), "mixing")
    cells = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mixing")
    sources = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    tilts = balance(cells, stored(source_targets(sources, weights, share, cap), "mixing"), cap)
    # Expected copies add up along falling sizes; each cell takes the whole copies that the running sum passes.
    rated = cells.withColumnRenamed("source", "_source").join(tilts, F.col("_source").eqNullSafe(F.col("source")))
    rated = rated.withColumn("rate", _rate(cap))
    falling = Window.partitionBy("source").orderBy(F.desc("size"))
    upto = F.sum(F.col("n") * F.col("rate")).over(falling.rowsBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.sum(F.col("n") * F.col("rate")).over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    whole = (F.floor(upto + 0.5) - F.floor(before + 0.5)).cast("long")
    shares = rated.select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", "rate", "n",
        F.least(whole, F.col("n") * cap).alias("whole"),
    )
    joined = sizes.join(shares, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    # A large cell is ranked in parts, each of which hands out its share of the copies beyond the common number.
    order = F.xxhash64("doc_id", F.lit("mix"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.ceil(F.col("n") / RANKED_ROWS))
    ranked = joined.withColumn("part", part)
    group = Window.partitionBy("source", "size", "part")
    common = F.floor(F.col("whole") / F.col("n"))
    extra = F.col("whole") - common * F.col("n")
    place = F.row_number().over(group.orderBy(order, "doc_id"))
    quota = F.round(extra * F.count(F.lit(1)).over(group) / F.col("n"))
    return ranked.select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        (common + F.when(place <= quota, 1).otherwise(0)).cast("int").alias("copies"),
    )
