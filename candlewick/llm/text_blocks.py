"""Whole texts in blocks of bounded size, and their words as bytes, for work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = bytes(range(128)).lower() + bytes(range(128, 256))
#: Tables for :func:`byte_words`: signs that are not part of a word become spaces, A-Z become a-z.
LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else 32 for c in _LOWER)
LETTERS_AND_DIGITS = bytes(c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in _LOWER)


def byte_words(text: bytes | None, table: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order; letters outside ASCII belong to words and keep their case."""
    return text.translate(table).split() if text else []


def text_blocks(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``size`` bytes of ``text``; a longer text is not cut."""
    for batch in batches:
        if batch.num_rows:
            column = batch.column(batch.schema.get_field_index(text))
            ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(ends // size)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(start, end - start)


def list_column(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Lists of the given sizes over values laid end to end."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))
