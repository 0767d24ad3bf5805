"""How the vocabulary of each source differs from its language and from other sources.

Terms are counted by a fixed-width digest; their strings stay where they were
read.  The smallest and largest string behind a digest show whether terms
collide, and those that do are counted apart by string.  Text is joined back
for the terms that are reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.tables import stored
from candlewick.llm.text_blocks import LETTERS, byte_words, text_blocks

#: Bytes of text counted at once in a task.
BLOCK_BYTES = 16_000_000
#: Up to so many frequent digests (about 24 bytes each in memory) go to every executor; more are joined by a shuffle.
BROADCAST_DIGESTS = 2_000_000
#: Probabilities are whole numbers of this many parts.
SCALE = 1_000_000_000
_KEY = ["lang", "digest", "apart"]

#: The report of :func:`source_divergence` over the table ``documents``, for at least 10 documents and 10 terms.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), langs AS (
  SELECT d.lang, count(k.term) AS v, coalesce(sum(k.n), 0) AS n
  FROM (SELECT DISTINCT lang FROM docs) d LEFT JOIN kept k ON d.lang = k.lang GROUP BY ALL
), counts AS (
  SELECT lang, source, term, count(*) AS c FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
  SELECT d.lang, d.source, coalesce(sum(c.c), 0) AS n
  FROM (SELECT DISTINCT lang, source FROM docs) d LEFT JOIN counts c ON d.lang = c.lang AND d.source = c.source GROUP BY ALL
), shares AS (
  SELECT s.lang, s.source, k.term, coalesce(c.c, 0) AS c,
         1 + (1000000000::HUGEINT * (coalesce(c.c, 0) + 2)) // (s.n + 2 * l.v)::HUGEINT AS p,
         1 + (1000000000::HUGEINT * (k.n + 2)) // (l.n + 2 * l.v)::HUGEINT AS q
  FROM sources s JOIN langs l USING (lang) JOIN kept k USING (lang)
  LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term
), pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
), report AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q) FROM shares WHERE c > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM report QUALIFY part = 'pair' OR rank <= 10
"""


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by lang and source, summed up within blocks of documents.

    Each group of a block also has one row with a null term, so that groups without terms show.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            langs, sources, texts = (c.to_pylist() for c in block.columns)
            groups: dict[tuple[str, str], int] = {}
            group = np.array([groups.setdefault(g, len(groups)) for g in zip(langs, sources)], np.int64)
            ids: dict[bytes, int] = {}
            found = [[ids.setdefault(w, len(ids)) for w in byte_words(t, LETTERS)] for t in texts]
            size = np.array([len(x) for x in found])
            flat = np.concatenate([np.array(x, np.int64) for x in found])
            width = max(1, len(ids))
            in_doc, times = np.unique(np.repeat(np.arange(len(texts)), size) * width + flat, return_counts=True)
            in_group, at = np.unique(group[in_doc // width] * width + in_doc % width, return_inverse=True)
            terms = pa.array(ids, pa.binary()).cast(pa.string()).take(pa.array(in_group % width))
            n = np.bincount(at, times, len(in_group)).astype(np.int64)
            number = np.concatenate([in_group // width, np.arange(len(groups))])
            none = np.zeros(len(groups), np.int64)
            names = [pa.array([g[i] for g in groups], pa.string()).take(pa.array(number)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([
                *names, pa.concat_arrays([terms, pa.nulls(len(groups), pa.string())]), pa.array(np.concatenate([n, none])),
                pa.array(np.concatenate([np.bincount(at, minlength=len(in_group)), none])),
            ], ["lang", "source", "term", "n", "docs"])

    texts = docs.select(
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _share(count: str | Column, total: str, kept: str) -> Column:
    """``1 + floor(SCALE * (count + 2) / (total + 2 * kept))`` without rounding at any size."""
    count = F.col(count) if isinstance(count, str) else count
    top = (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", top, (F.col(total) + 2 * F.col(kept)).cast("decimal(20,0)"))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distances(terms: DataFrame) -> DataFrame:
    """Sum the distance of every two sources of a lang over its terms, one matrix for each batch of terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            shares, offsets = batch.column(1).flatten().to_numpy(), np.concatenate([[0], np.cumsum(batch.column(1).value_lengths())])
            for lang in set(langs):
                p = np.stack([shares[offsets[i]:offsets[i + 1]] for i in np.flatnonzero(langs == lang)])
                for a in range(p.shape[1]):
                    q = p[:, a:a + 1]
                    value = ((p - q) ** 2 // (p + q)).sum(axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(value)), pa.array([a] * len(value), pa.int32()), pa.array(range(len(value)), pa.int32()),
                         pa.array(value)], ["lang", "a", "b", "value"])

    return terms.mapInArrow(run, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """Report, for every lang and source, the distance to each other source and its most typical terms.

    A lang keeps the terms that occur in at least ``min_docs`` of its rows.  Part
    ``pair`` has one row for each other source of the lang, part ``term`` the ``top``
    terms that the source uses more than its lang.  ``value`` is the distance of two
    smoothed shares p and q, ``(p-q)^2 / (p+q)`` in whole numbers; ``rank`` goes by value, then item.

    Null texts, langs and sources count as ''; sources without terms are reported, and
    repeated rows count each time.  Only the columns lang, source and text are read.
    ``digest_bits`` narrows the digests; collisions change no result.
    """
    rows = stored(count_terms(docs), "term-counts")
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits) if digest_bits < 64 else F.xxhash64("term")
    terms = rows.filter("term is not null").withColumn("digest", digest)

    # each list of digests is stored, so that Spark knows its size before it picks a join
    often = terms.groupBy("lang", "digest").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    frequent = stored(often.select("digest").distinct(), "frequent-digests")
    if frequent.count() <= BROADCAST_DIGESTS:
        frequent = F.broadcast(frequent)
    often = terms.join(frequent, "digest", "left_semi")
    strings = stored(often.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "digest-strings")
    mixed = stored(strings.filter("low <> high").select("digest", F.lit(True).alias("mixed")), "mixed-digests")
    apart = F.when(F.col("mixed"), F.col("term")).otherwise("").alias("apart")
    counts = often.join(mixed, "digest", "left").groupBy("lang", "source", "digest", apart)
    counts = stored(counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "digest-counts")

    kept = counts.groupBy(*_KEY).agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    counts = stored(counts.drop("docs").join(stored(kept.drop("docs"), "kept-terms"), _KEY), "kept-counts")

    groups = rows.select("lang", "source").distinct()
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy(*_KEY).agg(F.max("lang_n").alias("lang_n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    number = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number")
    groups = stored(groups.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0).select("*", number), "term-groups")

    shared = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "kept"))
    absent = groups.filter("kept > 0").groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("number", _share(F.lit(0), "total", "kept").alias("p")))), lambda x: x["p"]).alias("absent"))
    present = shared.groupBy(*_KEY).agg(F.map_from_entries(F.collect_list(F.struct("number", "p"))).alias("present"))
    dense = present.join(absent, "lang").select("lang", F.transform("absent", lambda p, i: F.coalesce(F.col("present")[i], p)).alias("p"))
    a, b = (groups.select("lang", F.col("source").alias(s), F.col("number").alias(n)) for s, n in (("source", "a"), ("item", "b")))
    pairs = a.join(b, "lang").filter("a <> b").join(_distances(dense), ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    typical = shared.withColumn("q", _share("lang_n", "lang_total", "kept")).filter("p > q").withColumn("value", _apart(F.col("p"), F.col("q")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    typical = typical.withColumn("place", F.rank().over(by_value)).filter(F.col("place") <= top)
    named = typical.join(strings, "digest").withColumn("item", F.when(F.col("apart") == "", F.col("low")).otherwise(F.col("apart")))
    named = named.withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "item"))).filter(F.col("rank") <= top)
    ranked = pairs.withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "item")))
    return ranked.unionByName(named.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
