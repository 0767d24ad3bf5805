"""Benchmark passages found in documents through a positional inverted index.

The index keeps, for each document, the positions of every benchmark term in
it, term by term; a document's lists stay together, so a search moves none of
them between executors.  A phrase is looked up from its rarest term: each
of its positions is a candidate, and the lists of the other terms, shifted by
their place in the phrase, thin the candidates out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.tables import stored
from candlewick.llm.text_blocks import LETTERS_AND_DIGITS, byte_words, list_column, text_blocks

#: Bytes of text indexed at once, and words of documents searched at once, in a task.
BLOCK_BYTES, BLOCK_WORDS = 8_000_000, 1_000_000
#: Candidates thinned out at once.
CANDIDATES = 2_000_000
#: Benchmark words sent to the tasks at once; a larger benchmark is searched in several passes.
WORDS_AT_ONCE = 1_000_000
_INDEX = "n_words long, terms array<int>, counts array<int>, positions array<int>"
_FOUND = "n_words long, hit_from array<int>, hit_to array<int>, items array<string>"


@dataclass
class Phrases:
    """Distinct windows of benchmark words, each with the items that hold it."""

    vocabulary: dict[bytes, int]
    terms: np.ndarray  #: term ids of each window, -1 beyond a short one
    item: np.ndarray  #: item numbers of all windows, window by window
    item_start: np.ndarray
    names: np.ndarray  #: each item's id as text


def read_phrases(items: Iterator[tuple[str, bytes]], words: int) -> Phrases:
    """Cut items into windows of ``words`` consecutive words; a shorter item is one window, one without words none."""
    vocabulary: dict[bytes, int] = {}
    windows: dict[tuple[int, ...], set[int]] = {}
    names: dict[str, int] = {}
    for name, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in byte_words(text, LETTERS_AND_DIGITS)]
        for i in range(max(1, len(ids) - words + 1) if ids else 0):
            windows.setdefault(tuple(ids[i:i + words]), set()).add(names.setdefault(name, len(names)))
    terms = np.full((len(windows), words), -1, np.int64)
    for row, window in zip(terms, windows):
        row[:len(window)] = window
    holders = list(windows.values())
    return Phrases(
        vocabulary, terms, np.array([i for h in holders for i in h], np.int64),
        np.cumsum([0, *map(len, holders)]), np.array(list(names), object),
    )


def build_index(docs: DataFrame, vocabulary: dict[bytes, int], text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace ``text`` by its number of words and the positions of each vocabulary term in it.

    ``terms`` ascend; ``counts`` says how many of ``positions`` belong to each.
    """
    added = T._parse_datatype_string(_INDEX)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c not in added.names and (keep_text or c != text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        for block in text_blocks(batches, "_bytes", BLOCK_BYTES):
            ids = []
            for value in block.column(block.schema.get_field_index("_bytes")):
                found = byte_words(value.as_py(), LETTERS_AND_DIGITS)
                ids.append(np.fromiter((get(w, -1) for w in found), np.int64, len(found)))
            size = np.array([len(x) for x in ids], np.int64)
            doc, flat = np.repeat(np.arange(len(ids)), size), np.concatenate(ids)
            position = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
            known = flat >= 0
            key, position = (doc * len(shared.value) + flat)[known], position[known]
            order = np.argsort(key, kind="stable")
            lists, counts = np.unique(key[order], return_counts=True)
            per_doc = np.bincount(lists // max(1, len(shared.value)), minlength=len(ids))
            yield pa.RecordBatch.from_arrays([
                *(block.column(block.schema.get_field_index(c)) for c in kept), pa.array(size),
                list_column((lists % max(1, len(shared.value))).astype(np.int32), per_doc),
                list_column(counts.astype(np.int32), per_doc),
                list_column(position[order].astype(np.int32), np.bincount(doc[known], minlength=len(ids))),
            ], [*kept, *added.names])

    schema = T.StructType([*docs.select(*kept).schema.fields, *added.fields])
    return docs.select(*kept, F.col(text).cast("binary").alias("_bytes")).mapInArrow(run, schema)


def term_counts(index: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` terms occurs in all indexed documents."""
    pairs = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("p")).groupBy("p.terms").agg(F.sum("p.counts").alias("n"))
    found, total = pairs.toArrow(), np.zeros(size, np.int64)
    total[found["terms"].to_numpy()] = found["n"].to_numpy()
    return total


class PhraseFinder:
    """Finds all phrases in blocks of posting lists, each phrase from its rarest term on."""

    def __init__(self, phrases: Phrases, counts: np.ndarray, slop: int) -> None:
        self._phrases, self._slop = phrases, slop
        self._length = (phrases.terms >= 0).sum(axis=1)
        rarity = np.where(phrases.terms >= 0, np.append(counts, 0)[phrases.terms], np.iinfo(np.int64).max)
        self._place = np.argsort(rarity, axis=1, kind="stable")
        self._term = np.take_along_axis(phrases.terms, self._place, axis=1)
        self.gap = phrases.terms.shape[1] + 2 * slop + 1  # between documents, so that no phrase spans two

    def __call__(self, term: np.ndarray, position: np.ndarray, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrase numbers and the positions at which they start, for postings over positions below ``end``."""
        span = end + 2 * self.gap
        keys = np.sort(term * span + position + self.gap)
        first = np.searchsorted(keys, self._term[:, 0] * span)
        number = np.searchsorted(keys, (self._term[:, 0] + 1) * span) - first
        turn = np.cumsum(number) // CANDIDATES
        for some in np.split(np.arange(len(number)), np.flatnonzero(np.diff(turn)) + 1):
            n = number[some]
            phrase = np.repeat(some, n)
            at = np.repeat(first[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
            start = keys[at] - self._term[phrase, 0] * span - self._place[phrase, 0]
            for k in range(1, self._term.shape[1]):
                wanted = self._term[phrase, k] * span + start + self._place[phrase, k]
                near = np.searchsorted(keys, wanted - self._slop)
                held = keys[np.minimum(near, len(keys) - 1)]
                good = (self._term[phrase, k] < 0) | ((near < len(keys)) & (held <= wanted + self._slop))
                phrase, start = phrase[good], start[good]
            yield phrase, start - self.gap

    def search(self, block: dict[str, pa.Array]) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Hit stretches (from, to) and item ids of each document of a block of index rows."""
        size = block["n_words"].to_numpy()
        base = np.cumsum(size + self.gap) - size - self.gap
        counts = pc.list_flatten(block["counts"]).to_numpy()
        position = pc.list_flatten(block["positions"]).to_numpy() + base[pc.list_parent_indices(block["positions"]).to_numpy()]
        end = int((size + self.gap).sum())
        edge, held = np.zeros(end + 1, np.int64), [np.empty(0, np.int64)]
        names = self._phrases.names
        term = np.repeat(pc.list_flatten(block["terms"]).to_numpy().astype(np.int64), counts)
        for phrase, start in self(term, position, end) if len(term) and len(names) else ():
            doc = np.searchsorted(base, np.maximum(start, 0) if self._slop == 0 else start + self._slop, side="right") - 1
            low, high = np.maximum(start, base[doc]), np.minimum(start + self._length[phrase], base[doc] + size[doc])
            np.add.at(edge, low, 1)
            np.add.at(edge, high, -1)
            n = self._phrases.item_start[phrase + 1] - self._phrases.item_start[phrase]
            at = np.repeat(self._phrases.item_start[phrase] - np.cumsum(n) + n, n) + np.arange(n.sum())
            held.append(np.unique(np.repeat(doc, n) * len(names) + self._phrases.item[at]))
        for doc, (starts, ends) in enumerate(zip(block["hit_from"].to_pylist(), block["hit_to"].to_pylist())):
            np.add.at(edge, base[doc] + np.array(starts, np.int64), 1)
            np.add.at(edge, base[doc] + np.array(ends, np.int64), -1)
        covered = np.diff((np.cumsum(edge) > 0).astype(np.int8), prepend=0)
        low, high = np.flatnonzero(covered > 0), np.flatnonzero(covered < 0)
        doc = np.searchsorted(base, low, side="right") - 1
        per_doc = np.bincount(doc, minlength=len(size))
        items = [set(x) for x in block["items"].to_pylist()]
        for key in np.unique(np.concatenate(held)):
            items[key // len(names)].add(names[key % len(names)])
        return (
            list_column((low - base[doc]).astype(np.int32), per_doc), list_column((high - base[doc]).astype(np.int32), per_doc),
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        )


def search_index(index: DataFrame, phrases: Phrases, counts: np.ndarray, slop: int = 0) -> DataFrame:
    """Replace the posting lists by the hit stretches and item ids, added to those found before."""
    added = T._parse_datatype_string(_FOUND)
    shared = index.sparkSession.sparkContext.broadcast(PhraseFinder(phrases, counts, slop))
    kept = [c for c in index.columns if c not in {*added.names, "terms", "counts", "positions"}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turn = np.cumsum(batch.column(batch.schema.get_field_index("n_words")).to_numpy()) // BLOCK_WORDS
            cuts = np.flatnonzero(np.diff(turn)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]) if batch.num_rows else ():
                block = dict(zip(batch.schema.names, batch.slice(start, end - start).columns))
                found = shared.value.search(block)
                yield pa.RecordBatch.from_arrays([*(block[c] for c in kept), block["n_words"], *found], [*kept, *added.names])

    return index.mapInArrow(run, T.StructType([*index.select(*kept).schema.fields, *added.fields]))


def find_passages(
    docs: DataFrame, items: DataFrame, words: int = 10, slop: int = 0, at_once: int = WORDS_AT_ONCE
) -> DataFrame:
    """Replace each document's ``text`` by where passages of ``items`` (item_id, text) occur in it.

    A passage is ``words`` consecutive words of an item, or a whole shorter item.
    ``n_words`` counts the document's words; ``hit_from`` and ``hit_to`` give the
    stretches inside any occurrence (first word and the one after the last);
    ``items`` lists the ids of the items found, as sorted distinct strings.

    With ``slop`` above 0, matches are by proximity: each word may stand up to
    ``slop`` places from where the passage puts it, seen from the passage's rarest word.

    Every row gives one row, whatever its ``doc_id``.  Null texts have no words, a
    null ``item_id`` counts as ''.  Columns with the names of the result are replaced.
    """
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("binary").alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // (6 * at_once)))
    nothing = F.array().cast("array<int>")
    found = docs.withColumns({"hit_from": nothing, "hit_to": nothing, "items": F.array().cast("array<string>")})
    for part in range(passes):
        some = texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        phrases = read_phrases(((r.item_id, r.text) for r in some.toLocalIterator()), words)
        index = stored(build_index(found, phrases.vocabulary, keep_text=part < passes - 1), "positional-index")
        found = search_index(index, phrases, term_counts(index, len(phrases.vocabulary)), slop)
    return found
