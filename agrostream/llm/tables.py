"""Helpers shared by the corpus operators: intermediate tables and row identities."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agrostream.config import fresh_dir

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Cuts the lineage of iterative jobs, and keeps a result that several branches
    use from being computed again. The files survive the loss of any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> list[Column]:
    """Two 64-bit hashes that together identify a row by the given columns.

    Rows with equal values share the key; a null differs from an empty text.
    """
    parts = [p for c in columns for p in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias("_row1"), F.xxhash64(F.lit(1), *parts).alias("_row2")]


def hash128(value: Column, first: str, second: str) -> list[Column]:
    """Two independent 64-bit hashes of ``value`` under the given names."""
    return [F.xxhash64(value).alias(first), F.xxhash64(F.lit(1), value).alias(second)]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of a string column; nulls become empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each stay near ``max_bytes``, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        total = batch.column(text).nbytes
        step = max(1, int(batch.num_rows * max_bytes / max(total, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_texts(df: DataFrame, text: str, schema: str | StructType, fn: Callable[[pa.RecordBatch], pa.RecordBatch],
              max_bytes: int = 16 << 20) -> DataFrame:
    """Apply ``fn`` to bounded record batches of ``df``; ``schema`` describes its result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, max_bytes):
            yield fn(part)

    return df.mapInArrow(run, schema)


def filter_texts(df: DataFrame, text: str, keep: Callable[[list[bytes]], list[bool]]) -> DataFrame:
    """The rows of ``df`` whose texts ``keep`` accepts, without a shuffle."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(keep(text_bytes(batch.column(text))), pa.bool_()))

    return map_texts(df, text, df.schema, run)
