"""SentencePiece ids and texts through a table of distinct chunks.

No piece of a space-marked vocabulary goes on past a word into the next space
marker, so a text can be cut before each run of spaces and every chunk
segmented on its own.  Each task keeps a table of the distinct chunks it has
met: a chunk is segmented once, and a text's ids are read from the table in the
order of its chunks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The space marker of SentencePiece vocabularies.
MARK = "▁"
#: Distinct chunks a task keeps; a fuller table starts anew after the text at hand.
TABLE_CHUNKS = 400_000
_CHUNK = re.compile(r" *[^ ]+| +")


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes; ``path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def check_chunks_stand_alone(model: bytes) -> None:
    """Raise unless chunks of this model can be segmented on their own and put together again."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    crossing = [p for p in map(sp.id_to_piece, range(sp.get_piece_size())) if re.search(f"[^{MARK}]{MARK}", p)]
    probe = "a  ﬁ  　b "
    if crossing or sp.decode(sp.encode(probe)) != probe:
        raise ValueError("the model has pieces across words or rewrites texts; chunks can't be segmented alone")


class ChunkTable(dict):
    """Position of each distinct chunk in flat arrays of ids; a missing chunk is segmented and added."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._ids, self._start = array("i"), array("q", [0])

    def __missing__(self, chunk: str) -> int:
        # encode() puts one marker in front, which stands for the chunk's first space
        self._ids.extend(self._sp.encode(chunk[1:]) if len(chunk) > 1 else [self._sp.piece_to_id(MARK)])
        self._start.append(len(self._ids))
        self[chunk] = position = len(self._start) - 2
        return position

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, in order."""
        if not text:
            return np.empty(0, np.int32)
        chunks = _CHUNK.findall(" " + text.replace(MARK, " "))
        at = np.fromiter(map(self.__getitem__, chunks), np.int64, len(chunks))
        ids, start = np.frombuffer(self._ids, np.int32), np.frombuffer(self._start, np.int64)
        first, size = start[at], start[at + 1] - start[at]
        ends = np.cumsum(size)
        return ids[np.repeat(first - ends + size, size) + np.arange(ends[-1])]


def encode_texts(df: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Append ``ids``: each whole text as the library's ``encode`` gives it, without begin or end ids.

    Null and empty texts get an empty list.  An existing column ``ids`` is replaced.
    """
    check_chunks_stand_alone(model)
    kept = [c for c in df.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model)
        for batch in batches:
            found = []
            for value in batch.column(batch.schema.get_field_index(text)):
                found.append(table.encode(value.as_py() or ""))
                if len(table) > TABLE_CHUNKS:
                    table = ChunkTable(model)
            yield _with_column(batch, kept, ids, _lists(found))

    schema = T.StructType([*df.select(*kept).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False))])
    return df.mapInArrow(run, schema)


def _lists(found: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(found) if found else np.empty(0, np.int32))


def _with_column(batch: pa.RecordBatch, kept: list[str], name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(c)) for c in kept), column], [*kept, name])


class PieceBytes:
    """The bytes each id stands for, laid end to end."""

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_control(i):
                pieces.append(b"")
            elif sp.is_unknown(i):
                pieces.append(" ⁇ ".encode())
            elif sp.is_byte(i):
                pieces.append(bytes([int(piece[3:5], 16)]))
            else:
                pieces.append(piece.replace(MARK, " ").encode())
        self._size = np.array([len(p) for p in pieces], np.int64)
        self._start = np.cumsum(self._size) - self._size
        self._flat = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; the marker that encoding put in front goes."""
        if not len(ids):
            return ""
        size = self._size[ids]
        ends = np.cumsum(size)
        flat = self._flat[np.repeat(self._start[ids] - ends + size, size) + np.arange(ends[-1])]
        return flat.tobytes().decode("utf-8", "replace").removeprefix(" ")


def decode_ids(df: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Append ``text``: what the library's ``decode`` gives for each list of ids (null: the empty text)."""
    kept = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceBytes(model)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            found = [pieces.decode(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else "" for v in column]
            yield _with_column(batch, kept, text, pa.array(found, pa.string()))

    return df.mapInArrow(run, T.StructType([*df.select(*kept).schema.fields, T.StructField(text, T.StringType())]))
