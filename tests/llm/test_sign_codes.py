"""Binary codes of vectors."""

from __future__ import annotations

import numpy as np

from candlewick.llm.binary_search import sign_codes


def _plain(vector):
    total = np.zeros(64)
    for i, v in enumerate(vector or []):
        total[i % 64] += 0 if v is None or v != v else v
    return sum(1 << i for i in range(64) if total[i] > 0)


def test_codes_use_every_number_of_a_vector(spark):
    rng = np.random.default_rng(3)
    half = rng.normal(size=64)
    other = 2 * rng.normal(size=64)
    odd = [float("nan"), None, 1.0, -1.0]
    vectors = [[*half], [*half, *other], [*half, *-other], [*half, *other, 5.0], None, [], odd, odd * 20]
    vectors = [v if v is None else [x if x is None else float(x) for x in v] for v in vectors]
    for kind in ("double", "float"):
        table = spark.createDataFrame(list(enumerate(vectors)), f"vec_id long, embedding array<{kind}>")
        codes = {r.vec_id: r.code % (1 << 64) for r in sign_codes(table).collect()}
        assert codes == {i: _plain(v) for i, v in enumerate(vectors)}
        assert codes[1] != codes[2]
