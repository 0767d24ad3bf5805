"""Tokens of two tokenizers aligned over the bytes they stand for.

Within a task everything is an Arrow table.  The ids of a block of documents
are flattened, the byte lengths summed up, and both sides joined on the sum at
which a token ends.  Both tokenizers cover the same bytes, so a sum names a
document and an end within it.  Each row of the join is one pair of overlapping
tokens.  Counts of pairs are made for each document and each batch, then merged
by Spark.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from candlewick.llm.sentencepiece_codec import MARK, TABLE_CHUNKS, ChunkTable, check_chunks_stand_alone
from candlewick.llm.tables import stored
from candlewick.llm.text_blocks import list_column, text_blocks

#: How byte-level vocabularies of this kind cut a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text aligned at once in a task.
BLOCK_BYTES = 2_000_000
#: Pair counts sent to the tasks at once; more are looked up in several passes.
PAIRS_AT_ONCE = 4_000_000
_LONG_BLANK = re.compile(r"\s{2000}")


def read_byte_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON; ``path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class ByteTokenizer:
    """A byte-level BPE whose ids follow the order of its merges."""

    def __init__(self, model: str) -> None:
        vocabulary = json.loads(model)["model"]["vocab"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        sign_bytes = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"] for t in json.loads(model)["added_tokens"]}
        ranks = {bytes(sign_bytes[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._patient = Tokenizer.from_str(model)
        self._patient.encode_special_tokens = True
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; strings of special tokens are plain text."""
        if _LONG_BLANK.search(text):  # too deep for the fast library's pattern matching
            return self._patient.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


def piece_bytes(model: bytes) -> list[bytes]:
    """The bytes of each SentencePiece id."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [(i, sp.id_to_piece(i)) for i in range(sp.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(MARK, " ").encode() for i, p in pieces]


class _Side:
    """One tokenizer's ids over a block of documents."""

    def __init__(self, tokens: list[bytes], inner: str, last: str) -> None:
        self.tokens = pa.array(tokens, pa.large_binary())
        self.sizes = pa.array([len(t) for t in tokens], pa.int64())
        self.written = [f"{i}{inner}" for i in range(len(tokens))] + [f"{i}{last}" for i in range(len(tokens))]

    def spelled(self, ids: list) -> list[bytes]:
        """The joined token bytes of each document."""
        flat = self.tokens.take(pa.array(np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32)))
        offsets = np.frombuffer(flat.buffers()[1], np.int64) if len(flat) else np.zeros(1, np.int64)
        data, at = memoryview(flat.buffers()[2] or b""), offsets[np.cumsum([0, *map(len, ids)])]
        return [bytes(data[s:e]) for s, e in zip(at[:-1], at[1:])]

    def ends(self, lists: pa.ListArray, name: str) -> pa.Table:
        """Ids by the running byte sum at which they end, with the number of their document."""
        ids = pc.list_flatten(lists)
        return pa.table({"end": pc.cumulative_sum(self.sizes.take(ids)), name: ids, f"{name}_doc": pc.list_parent_indices(lists)})


class Aligner:
    """Aligns blocks of texts; made once for each task."""

    def __init__(self, byte_model: str, piece_model: bytes) -> None:
        self._bytes, self._piece_model = ByteTokenizer(byte_model), piece_model
        self._chunks = ChunkTable(piece_model)
        self._a, self._b = _Side(self._bytes.tokens, ",", "|"), _Side(piece_bytes(piece_model), ",", ";")
        self._written = pa.array(self._a.written + self._b.written, pa.large_string())

    def __call__(self, texts: list[str | None]) -> dict[str, pa.Array]:
        spaced = [" " + t if t else "" for t in texts]
        a = [np.array(self._bytes.encode(t), np.int32) for t in spaced]
        b = []
        for t in texts:
            b.append(self._chunks.encode(t or ""))
            if len(self._chunks) > TABLE_CHUNKS:
                self._chunks = ChunkTable(self._piece_model)
        same = [x == y == t.encode() for x, y, t in zip(self._a.spelled(a), self._b.spelled(b), spaced)]
        nothing = np.empty(0, np.int32)
        a, b = ([x if ok else nothing for x, ok in zip(ids, same)] for ids in (a, b))
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a, b))
        ends_a = self._a.ends(list_column(np.concatenate([nothing, *a]), n_a), "a")
        ends_b = self._b.ends(list_column(np.concatenate([nothing, *b]), n_b), "b")
        links = ends_a.join(ends_b, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        in_a, in_b = (pc.is_valid(links[c]).to_numpy() for c in "ab")
        # a token that ends later still covers this stretch; a document's last end is common to both sides
        ids_a, ids_b, doc = (pc.fill_null_backward(links[c]).to_numpy() for c in ("a", "b", "a_doc"))
        pairs = pa.table({"doc": doc, "pair": ids_a * np.int32(len(self._b.tokens)) + ids_b})
        counts = pairs.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
        per_doc = np.bincount(counts["doc"].to_numpy(), minlength=len(texts))
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(doc[in_a & in_b], minlength=len(texts)).astype(np.int64)),
            "n_links": pa.array(np.bincount(doc, minlength=len(texts)).astype(np.int64)),
            "groups": self._groups(ids_a, ids_b, in_a, in_b, n_a + n_b),
            "pairs": list_column(counts["pair"].to_numpy(), per_doc),
            "times": list_column(counts["count_all"].to_numpy().astype(np.int32), per_doc),
        }

    def _groups(self, ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """``a1,a2|b1;a3|b2`` for each document: in each group the ids of one side, then those of the other."""
        common = in_a & in_b
        group = np.cumsum(common) - common
        upto_a, upto_b = np.cumsum(in_a)[common], np.concatenate([[0], np.cumsum(in_b)[common]])
        order = np.empty(sizes.sum(), np.int32)
        order[np.arange(in_a.sum()) + upto_b[group[in_a]]] = ids_a[in_a] + len(self._a.tokens) * common[in_a]
        order[np.arange(in_b.sum()) + upto_a[group[in_b]]] = (
            ids_b[in_b] + len(self._b.tokens) * common[in_b] + len(self._a.written))
        flat = self._written.take(pa.array(order))
        offsets = np.frombuffer(flat.buffers()[1], np.int64) if len(flat) else np.zeros(1, np.int64)
        data, at = memoryview(flat.buffers()[2] or b""), offsets[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.array([str(data[s:max(s, e - 1)], "ascii") for s, e in zip(at[:-1], at[1:])], pa.string())


_ADDED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, times array<int>"


def align_texts(df: DataFrame, byte_model: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """Replace ``text`` by its alignment under a byte-level (A) and a SentencePiece (B) tokenizer.

    ``groups`` lists the ids between common ends (``a1,a2|b1;a3|b2``).  ``pairs``
    holds the distinct pairs of overlapping tokens, as A id times B's vocabulary size
    plus B id, and ``times`` how often each occurs.  A null or empty text, or
    one that a tokenizer does not spell exactly, has zeros and empty values.  Each row
    is read by itself, so null or repeated ids do no harm; columns with the names
    of the result are replaced.
    """
    check_chunks_stand_alone(piece_model)
    added = T._parse_datatype_string(_ADDED)
    kept = [c for c in df.columns if c != text and c not in added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = Aligner(byte_model, piece_model)
        for block in text_blocks(batches, text, BLOCK_BYTES):
            found = align(block.column(block.schema.get_field_index(text)).to_pylist())
            old = [block.column(block.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*old, *found.values()], [*kept, *found])

    return df.select(*kept, text).mapInArrow(run, T.StructType([*df.select(*kept).schema.fields, *added.fields]))


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often each ``pair`` is linked in all documents (``count``), and whether its B id has none more frequent (``best``)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.table({"pair": pc.list_flatten(batch.column(0)), "n": pc.cast(pc.list_flatten(batch.column(1)), pa.int64())})
            counts = flat.group_by("pair", use_threads=False).aggregate([("n", "sum")])
            yield from counts.select(["pair", "n_sum"]).rename_columns(["pair", "n"]).to_batches()

    merged = aligned.select("pairs", "times").mapInArrow(partial, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("count"))
    merged = stored(merged, "token-pairs")
    top = merged.groupBy((F.col("pair") % b_size).alias("b")).agg(F.max("count").alias("top"))
    return merged.join(top, F.col("pair") % b_size == F.col("b")).select("pair", "count", (F.col("count") == F.col("top")).alias("best"))


def with_link_counts(aligned: DataFrame, counts: DataFrame, at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` (links whose pair is ``best``) and ``count_sum`` (counts over all links).

    At most about ``at_once`` pair counts travel to the tasks together.  A larger table
    of counts is looked up part by part, each adding to the sums of the one before.
    """
    spark = aligned.sparkSession
    parts = max(1, -(-counts.count() // at_once))
    found = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        table = counts.filter(F.pmod(F.hash("pair"), F.lit(parts)) == part).toArrow().sort_by("pair")
        shared = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "count", "best")])
        found = _look_up(found if part == 0 else stored(found, "token-links"), shared)
    return found.drop("pairs", "times")


def _look_up(found: DataFrame, shared) -> DataFrame:
    names = found.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = shared.value
        for batch in batches:
            column = dict(zip(names, batch.columns))
            ids, times = (pc.list_flatten(column[c]).to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
            if len(pair) and len(ids):
                doc = pc.list_parent_indices(column["pairs"]).to_numpy()
                at = np.minimum(np.searchsorted(pair, ids), len(pair) - 1)
                times = np.where(pair[at] == ids, times, 0).astype(np.int64)
                for name, value in (("n_best", times * best[at]), ("count_sum", times * count[at])):
                    total = column[name].to_numpy().copy()
                    np.add.at(total, doc, value)
                    column[name] = pa.array(total)
            yield pa.RecordBatch.from_arrays(list(column.values()), names)

    return found.mapInArrow(run, found.schema)
