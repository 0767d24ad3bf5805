"""Groups of near-identical documents by SimHash, compared bit plane by bit plane.

A document's fingerprint has 64 bits: each is the majority, over the hashes of
all its word shingles, of that bit.  Two fingerprints link when they differ in
few bits.  Linked fingerprints agree on at least one of several segments, so
only fingerprints that share a segment's value meet in a block.  A block keeps
its fingerprints as bit planes - one machine word holds the same bit of 64
fingerprints - and adds up the differing bits of 64 pairs at a time with
bitwise counters, dropping words in which every pair is already too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.tables import stored, whole_text

BITS = 64
SEED = 42
#: Distinct fingerprints a block should hold, and the number at which a block is split into cells.
BLOCK_ROWS = 4096
CELL_ROWS = 8192


def fingerprint(text: str, words: int = 3) -> int:
    """Majority bits of the XXH64 hashes of all shingles of ``words`` words, A-Z in lower case.

    Shingles count as often as they occur.  A text of fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()  # bytes split at ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    n = min(words, len(tokens))
    size = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    end = np.cumsum(size) - 1
    start = (end - size + 1)[: len(tokens) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(start, end[n - 1:].tolist())], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text, as a signed 64-bit number (null text: 0)."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return documents.select("doc_id", of(whole_text()).alias("fingerprint"))


def planes_of(values: np.ndarray) -> np.ndarray:
    """Bit planes of ``values``: word ``[b, w]`` holds bit ``b`` of values ``64 w`` to ``64 w + 63``."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all pairs of ``left`` and ``right`` that differ in at most ``radius`` bits."""
    planes, full = planes_of(right), ~np.uint64(0)
    counters = max(1, ceil(log2(radius + 1))) if radius else 0
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for first in range(0, len(left), 256):
        queries = left[first:first + 256]
        row, word = (x.ravel() for x in np.indices((len(queries), planes.shape[1])))
        over = np.zeros(len(row), np.uint64)  # pairs already beyond the radius
        count = np.zeros((counters, len(row)), np.uint64)  # binary counters, one bit of each per plane
        for b in range(BITS):
            carry = planes[b][word] ^ np.where((queries[row] >> np.uint64(b)) & np.uint64(1), full, np.uint64(0))
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            over |= carry
            if radius & (radius + 1):  # not every counter value is allowed
                over |= _above(count, radius)
            if b % 4 == 3:
                alive = over != full
                if not alive.all():
                    row, word, over, count = row[alive], word[alive], over[alive], count[:, alive]
        near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(near)
        i, j = row[at] + first, word[at] * 64 + bit
        found.append((i[j < len(right)], j[j < len(right)]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _above(count: np.ndarray, radius: int) -> np.ndarray:
    """Bits set where the binary counters hold more than ``radius``."""
    more, equal = np.zeros(count.shape[1], np.uint64), ~np.zeros(count.shape[1], np.uint64)
    for c in reversed(range(len(count))):
        if radius >> c & 1:
            equal &= count[c]
        else:
            more |= equal & count[c]
            equal &= ~count[c]
    return more


def _forest(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest position linked to each position by the pairs ``(i, j)``."""
    low = np.arange(size)
    while True:
        best = low.copy()
        np.minimum.at(best, i, low[j])
        np.minimum.at(best, j, low[i])
        best = best[best]
        if (best == low).all():
            return low
        low = best


def link_fingerprints(distinct: DataFrame, radius: int = 2, bits: int = BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect all fingerprints within ``radius`` differing bits of each other.

    ``distinct`` holds each ``fingerprint`` once.  Within a block the edges form
    a forest - one edge for each fingerprint but the smallest of its group - so
    a group of any size gives as many edges as members.  Blocks above
    ``CELL_ROWS`` are split, and each pair of parts is compared in a task of its
    own.
    """
    rows = distinct.count()
    segments = radius + 1
    edges_at = [round(k * bits / segments) for k in range(segments + 1)]
    # A narrower part of a segment makes fewer, fuller blocks; it never parts a pair that agrees on the segment.
    width = max(0, ceil(log2(max(1, rows / BLOCK_ROWS))))
    keys = [
        F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << min(width, hi - lo)) - 1))
        for lo, hi in zip(edges_at, edges_at[1:])
    ]
    blocks = distinct.select(
        "fingerprint", F.posexplode(F.array(*keys)).alias("segment", "value")
    )
    parts = blocks.groupBy("segment", "value").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (
        blocks.join(parts, ["segment", "value"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("segment", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                "part", "fingerprint")
    )

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        low, high = key[2], key[3]
        cell = cell.sort_values("fingerprint", ignore_index=True)
        values = cell["fingerprint"].to_numpy(np.int64).view(np.uint64)
        left, right = (np.flatnonzero(cell["part"] == p) for p in (low, high))
        i, j = near_pairs(values[left], values[right], radius)
        root = _forest(len(values), left[i], right[j])
        linked = root != np.arange(len(values))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[root[linked]]})

    return cells.groupBy("segment", "value", "low", "high").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, words: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``radius`` differing bits, the document itself included.  Null and empty
    texts share fingerprint 0 and so form one group.  Exact copies are folded
    before anything is compared.
    """
    prints = stored(fingerprints(documents, words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    # Components are sets of fingerprints; their smallest doc_id is taken afterwards.
    groups = connected_components(link_fingerprints(first.select("fingerprint"), radius))
    known = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(known.join(least, "component").select("fingerprint", "component_id"), "fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
