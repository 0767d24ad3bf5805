"""Exact nearest neighbours of binary codes by multi-index hashing.

Codes are cut into segments, and a table for each segment lists the codes by
that segment's value.  A search looks up all values within a radius of the
query's segments.  Once every segment was searched to radius ``r``, any code not
yet seen differs by more than ``r`` bits in each segment, so it is at least
``segments * (r + 1)`` bits away.  The radius grows for those queries whose k-th
best verified distance isn't below that bound yet; the others are done.  Codes
farther away than a query's k-th best so far are left out at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import stored

BITS = 64
SEGMENT_BITS = 16
SEGMENTS = BITS // SEGMENT_BITS


def sign_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, code)``: 64 bits, each the sign of one number of the vector.

    A vector of more than 64 numbers is folded first: bit ``i`` is the sign of the
    sum of the numbers ``i``, ``i + 64``, ``i + 128`` and so on, so all of them count.
    Null vectors, nulls and NaN inside a vector and missing numbers give 0 bits,
    or count as 0 in a sum.
    """
    def summed(i: Column) -> Column:
        places = F.sequence(i, i + BITS * F.floor((F.size(vector) - 1 - i) / BITS).cast("int"), F.lit(BITS))
        number = lambda at: F.coalesce(F.nanvl(F.get(vector, at).cast("double"), F.lit(0.0)), F.lit(0.0))
        return F.aggregate(places, F.lit(0.0), lambda total, at: total + number(at))

    folded = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), summed)
    vectors = vectors.select(key, F.when(F.size(vector) > BITS, folded).otherwise(F.col(vector).cast("array<double>")).alias("_folded"))

    def bit(i: int) -> Column:
        value = F.get("_folded", F.lit(i))
        return F.when((value > 0) & ~F.isnan(value), F.lit(-(1 << 63) if i == 63 else 1 << i)).otherwise(F.lit(0)).cast("long")

    code = bit(0)
    for i in range(1, BITS):
        code = code.bitwiseOR(bit(i))
    return vectors.select(key, code.alias("code"))


def _segments(code: Column) -> list[Column]:
    return [F.shiftrightunsigned(code, SEGMENT_BITS * s).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).cast("int") for s in range(SEGMENTS)]


def _first_met(difference: Column, radius: int) -> Column:
    """The first segment that differs in ``radius`` bits, if none differs in fewer; else null."""
    apart = [F.bit_count(s) for s in _segments(difference)]
    first = reduce(lambda found, s: found.when(apart[s] == radius, s), range(1, SEGMENTS), F.when(apart[0] == radius, 0))
    return F.when(F.least(*apart) == radius, first)


def top_k(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query, rank, neighbour, distance)``: the ``k`` nearest codes of each query, itself left out.

    Both tables hold ``vec_id`` and ``code``.  Order is by distance, then by
    ``vec_id``; with fewer than ``k`` other codes all are returned.  Equal codes
    are looked up once: a code's copies only count through their ``k`` smallest
    ids (one more, as the query itself may be among them), which are all that a
    result can hold.
    """
    spark = codes.sparkSession
    placed = F.row_number().over(Window.partitionBy("code", "part").orderBy("vec_id"))
    parts = codes.select("vec_id", "code", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part")).withColumn("place", placed)
    copies = parts.filter(F.col("place") <= k + 1).groupBy("code").agg(
        F.slice(F.array_sort(F.collect_list("vec_id")), 1, k + 1).alias("ids")
    )
    copies = stored(copies, "binary-search")
    table = stored(copies.select("code", F.posexplode(F.array(*_segments(F.col("code")))).alias("segment", "value")), "binary-search")
    waiting = stored(queries.select(F.col("vec_id").alias("query"), F.col("code").alias("query_code"), F.lit(BITS).alias("bound")), "binary-search")
    best, done = None, []
    order = Window.partitionBy("query").orderBy("distance", "neighbour")
    difference = F.col("query_code").bitwiseXOR(F.col("code"))
    for radius in range(SEGMENT_BITS + 1):
        flips = spark.range(1 << SEGMENT_BITS).select(F.col("id").cast("int").alias("flip")).filter(F.bit_count("flip") == radius)
        probes = waiting.select("*", F.posexplode(F.array(*_segments(F.col("query_code")))).alias("segment", "own"))
        probes = probes.crossJoin(F.broadcast(flips)).select(  # at most 12,870 masks
            "query", "query_code", "bound", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value")
        )
        # A code is verified where its first segment comes within the radius, so no earlier step has seen it.
        met = probes.join(table, ["segment", "value"]).filter(
            (F.bit_count(difference) <= F.col("bound")) & (_first_met(difference, radius) == F.col("segment"))
        ).select("query", "code", F.bit_count(difference).alias("distance"))
        near = met.join(copies, "code").select("query", "distance", F.explode("ids").alias("neighbour")).filter("query != neighbour")
        if best is not None:
            near = near.union(best.join(waiting.select("query"), "query", "left_semi").select("query", "distance", "neighbour"))
        best = stored(near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), "binary-search")
        reach = best.groupBy("query").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("kth")).filter(F.col("n") == k)
        # Ties at the bound would still matter: an unseen code there could have a smaller id.
        covered = F.col("kth") < SEGMENTS * (radius + 1) if radius < SEGMENT_BITS else F.lit(True)
        reached = stored(waiting.join(reach, "query", "left").select(
            "query", "query_code", F.coalesce("kth", F.lit(BITS)).alias("bound"), F.coalesce(covered, F.lit(False)).alias("covered")
        ), "binary-search")
        done.append(best.join(reached.filter("covered"), "query", "left_semi"))
        waiting = reached.filter("not covered").drop("covered")
        if waiting.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found.select("query", "rank", "neighbour", "distance")
