"""Token-id columns: written by an encoder on the executors, and digested."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

#: Ids as they are packed: little-endian, unsigned, 32 bits.
ID = np.dtype("<u4")


class Encoder(Protocol):
    def pack(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text."""


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def with_token_ids(docs: DataFrame, encoder: Encoder, rows: int = 500) -> DataFrame:
    """``docs`` with ``text`` replaced by ``token_ids``, ``rows`` texts at a time.

    The encoder is broadcast. A Python worker keeps it from task to task, and
    with it the words it has met.
    """
    carried = [c for c in docs.columns if c not in ("text", "token_ids")]
    schema = StructType([*(docs.schema[c] for c in carried), StructField("token_ids", ArrayType(IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, rows):
            packed = shared.value.pack(batch.column(batch.num_columns - 1).to_pylist())
            ends = np.cumsum([0, *map(len, packed)]) // ID.itemsize
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), ID).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*carried, "token_ids"])

    return docs.select(*[f"`{c}`" for c in carried], "text").mapInArrow(encode, schema)


def token_digests(encoded: DataFrame, ids_as_bytes: Callable[[np.ndarray], bytes], decode: Callable[[list[int]], bytes], rows: int = 500) -> DataFrame:
    """Per row of ``doc_id`` and ``token_ids``: the number of ids, and SHA-256
    digests of the ids as bytes and of the text they decode to."""
    schema = StructType([encoded.schema["doc_id"], StructField("n_tokens", LongType()), *(StructField(c, StringType()) for c in ("ids_sha256", "decoded_sha256"))])
    shared = encoded.sparkSession.sparkContext.broadcast((ids_as_bytes, decode))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_bytes, text_of = shared.value
        for batch in _slices(batches, rows):
            ids = [row.values.to_numpy() for row in batch.column(1)]
            digests = [[hashlib.sha256(f(row)).hexdigest() for row in ids] for f in (as_bytes, lambda row: text_of(row.tolist()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(row) for row in ids], pa.int64()), *(pa.array(d, pa.string()) for d in digests)], schema.fieldNames()
            )

    return encoded.select("doc_id", "token_ids").mapInArrow(digest, schema)
