"""Distribution helpers against brute force, including groups split across tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from candlewick.operators.sizing import (
    estimated_bytes,
    ranks_within_groups,
    sized_broadcast,
    with_positions,
)


def _data(spark, seed=5):
    rng = random.Random(seed)
    rows = []
    # Made-up values: one dominant group with many ties, several small ones.
    for i in range(3000):
        rows.append(("hot", f"s{i}", float(rng.choice([0.0, 0.0, 0.0, rng.uniform(-1, 1)]))))
    for g in range(5):
        for i in range(rng.randint(1, 40)):
            rows.append((f"g{g}", f"s{i}", float(rng.randint(-3, 3))))
    return spark.createDataFrame(rows, "grp string, sym string, v double"), rows


def test_ranks_match_brute_force_when_groups_are_split(spark):
    df, rows = _data(spark)
    got = {(r.grp, r.sym): (r.rank, r._n) for r in ranks_within_groups(df, "grp", "v", partitions=7).collect()}
    assert len(got) == len(rows)
    by_group = {}
    for g, s, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, s, v in rows:
        vals = by_group[g]
        assert got[(g, s)] == (1 + sum(1 for x in vals if x < v), len(vals))


def test_positions_are_a_dense_global_order(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    got = sorted((r.k, r.position) for r in with_positions(df, ["k"], partitions=7).collect())
    assert [p for _, p in got] == list(range(1, 5001))


def test_positions_do_not_rely_on_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = [r.position for r in with_positions(spark.range(0, 400_000), ["id"], partitions=9).collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(got) == list(range(1, 400_001))


def test_broadcast_only_when_estimate_is_small(spark, lake):
    small = spark.read.parquet(f"{lake}/listing.parquet")
    assert estimated_bytes(small) < 10_000_000
    plan = sized_broadcast(small)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan.lower()
    big = sized_broadcast(small, max_bytes=1)
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()
