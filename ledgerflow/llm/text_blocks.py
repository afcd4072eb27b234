"""Texts in blocks: models ask about what is distinct in a block, once, instead of about every word or byte.

A block is one row with its texts compressed, so it moves between tasks at a third of its
size. Blocks are stored: whatever reads them again finds the same texts in the same order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import blocks

#: Bytes of text in a block, but for single longer texts.
BLOCK_BYTES = 2**23
LEVEL = 5


def text_blocks(documents: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """(block, number, texts): the rows of ``documents`` in blocks, each with a name and a random number."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", size):
            name, texts = uuid.uuid4(), pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=LEVEL))
            with pa.ipc.new_stream(texts, block.schema, options=options) as stream:
                stream.write_batch(block)
            columns = [pa.array([name.hex]), pa.array([name.int >> 96]), pa.array([texts.getvalue().to_pybytes()])]
            yield pa.record_batch(columns, ["block", "number", "texts"])

    return stored(documents.mapInArrow(pack, "block string, number long, texts binary"), "text-blocks")


def rows_of_block(texts: pa.BinaryScalar) -> pa.Table:
    """The rows that a block was made of."""
    return pa.ipc.open_stream(texts.as_buffer()).read_all().combine_chunks()


def distinct_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``values`` and the place of each value among them; hashing is faster than sorting all."""
    codes, found = pd.factorize(values)
    order = np.argsort(found)
    place = np.empty(len(found), np.int64)
    place[order] = np.arange(len(found))
    return found[order], place[codes]


def packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(numbers).tobytes())


def unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(value.as_buffer()), kind) for value in column]


def packed_sorted(numbers: np.ndarray) -> bytes:
    """Ascending numbers as their differences, which are smaller."""
    return packed(np.diff(numbers, prepend=numbers.dtype.type(0)))


def unpacked_sorted(column: pa.ChunkedArray | pa.Array, kind: type) -> list[np.ndarray]:
    return [np.cumsum(differences, dtype=kind) for differences in unpacked(column, kind)]
