"""Framed binary records, encoded and decoded a whole Arrow batch at a time.

Framing: byte 0x00, a 4-byte big-endian schema id, then one record in the Avro
binary encoding. Strings are the zigzag varint of their UTF-8 length followed by
the bytes; ints and longs are zigzag varints (7 bits per byte, lowest group first,
high bit set on every byte but the last); floats and doubles are 4 and 8 bytes
little-endian.

Every step handles one field of all messages in a batch with numpy, so there is no
loop over rows, and float bits are copied as they are, those of NaN included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MAX_VARINT_BYTES = 10
HEADER_BYTES = 5

Fields = list[tuple[str, str]]

SPARK_TYPES = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(),
               "float": T.FloatType(), "double": T.DoubleType()}
FIXED_WIDTH = {"float": "<f4", "double": "<f8"}


def _binary(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Byte strings of the given sizes that lie one after another in ``data``."""
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def varint_bytes(values: np.ndarray) -> pa.Array:
    """Zigzag varints of 64-bit integers."""
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    rest = zigzag[:, None] >> (7 * np.arange(MAX_VARINT_BYTES, dtype=np.uint64))
    used = rest != 0
    used[:, 0] = True
    groups = (rest & np.uint64(127)).astype(np.uint8)
    groups[:, :-1] |= used[:, 1:].astype(np.uint8) << 7
    return _binary(groups[used], used.sum(axis=1))


def _field_bytes(column: pa.Array, kind: str) -> list[pa.Array]:
    if kind == "string":
        text = column.cast(pa.binary()).fill_null(b"")
        return [varint_bytes(pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)), text]
    values = column.fill_null(0).to_numpy(zero_copy_only=False)
    if kind in FIXED_WIDTH:
        raw = np.ascontiguousarray(values, FIXED_WIDTH[kind])
        return [_binary(raw.view(np.uint8), np.full(len(raw), raw.itemsize))]
    return [varint_bytes(values.astype(np.int64))]


def encode_record(df: DataFrame, fields: Fields, schema_id: int, out: str) -> DataFrame:
    """Add ``out``: the framed record of the given (column, type) fields, in that order.

    A row with a null field gets a null record.
    """
    kept = [c for c in df.columns if c != out or c in dict(fields)]
    header = pa.scalar(b"\0" + (schema_id & 0xFFFFFFFF).to_bytes(4, "big"), pa.binary())
    separator = pa.scalar(b"", pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, complete = [], pa.array(np.ones(batch.num_rows, bool))
            for name, kind in fields:
                column = batch.column(name)
                parts += _field_bytes(column, kind)
                complete = pc.and_(complete, column.is_valid())
            record = pc.binary_join_element_wise(header, *parts, separator)
            record = pc.if_else(complete, record, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*batch.columns, record], [*batch.schema.names, out])

    source = df.select(*kept)
    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField(out, T.BinaryType())]))


class RecordReader:
    """Reads the fields of many records side by side; ``ok`` tells which are sound so far."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data = data if len(data) else np.zeros(1, np.uint8)
        self.at, self.end = start.astype(np.int64), end.astype(np.int64)
        self.ok = np.ones(len(start), bool)

    def _peek(self, width: int) -> np.ndarray:
        """The next bytes of each record; 0xFF, which ends no varint, beyond its end."""
        places = self.at[:, None] + np.arange(width)
        found = self.data[np.minimum(places, len(self.data) - 1)]
        return np.where(places < self.end[:, None], found, np.uint8(255))

    def _advance(self, size: np.ndarray | int, sound: np.ndarray) -> None:
        self.ok &= sound
        self.at = np.where(self.ok, self.at + size, self.at)

    def varint(self) -> np.ndarray:
        raw = self._peek(MAX_VARINT_BYTES)
        last = raw < 128
        size = last.argmax(axis=1) + 1
        groups = np.where(np.arange(MAX_VARINT_BYTES) < size[:, None], raw & 127, 0).astype(np.uint64)
        value = np.bitwise_or.reduce(groups << (7 * np.arange(MAX_VARINT_BYTES, dtype=np.uint64)), axis=1)
        self._advance(size, last.any(axis=1))
        return ((value >> np.uint64(1)) ^ (np.uint64(0) - (value & np.uint64(1)))).view(np.int64)

    def fixed(self, kind: str) -> np.ndarray:
        width = np.dtype(FIXED_WIDTH[kind]).itemsize
        raw = np.ascontiguousarray(self._peek(width))
        self._advance(width, self.at + width <= self.end)
        return raw.view(FIXED_WIDTH[kind]).ravel()

    def string(self) -> pa.Array:
        size = self.varint()
        fits = (size >= 0) & (size <= self.end - self.at)
        size = np.where(self.ok & fits, size, 0)
        before = np.cumsum(size) - size
        text = _binary(self.data[np.repeat(self.at - before, size) + np.arange(size.sum())], size)
        self._advance(size, fits)
        try:
            return text.cast(pa.string())
        except pa.ArrowInvalid:  # at least one is not UTF-8: find out which
            readable = [_is_utf8(t) for t in text.to_pylist()]
            self.ok &= readable
            return pc.if_else(pa.array(readable), text, pa.scalar(b"", pa.binary())).cast(pa.string())

    def read(self, kind: str) -> pa.Array:
        if kind == "string":
            return self.string()
        if kind in FIXED_WIDTH:
            return pa.array(self.fixed(kind))
        return pa.array(self.varint()).cast(pa.int32() if kind == "int" else pa.int64(), safe=False)


def _is_utf8(text: bytes) -> bool:
    try:
        text.decode()
        return True
    except UnicodeDecodeError:
        return False


def _decode(value: pa.Array, schemas: dict[int, Fields], names: list[str]) -> list[pa.Array]:
    """Schema id, the fields called ``names`` and the error of each framed message."""
    n = len(value)
    ends = np.frombuffer(value.buffers()[1], np.int32)[value.offset: value.offset + n + 1] if n else np.zeros(1, np.int32)
    data = np.frombuffer(value.buffers()[2] or b"", np.uint8)
    null = value.is_null().to_numpy(zero_copy_only=False)
    start, end = ends[:-1], np.where(null, ends[:-1], ends[1:])
    header = RecordReader(data, start, end)._peek(HEADER_BYTES)
    whole = end - start >= HEADER_BYTES
    schema_id = np.ascontiguousarray(header[:, 1:]).view(">i4").ravel().astype(np.int32)
    error = np.select(
        [null, (end == start) | (header[:, 0] != 0), ~whole, ~np.isin(schema_id, list(schemas))],
        ["tombstone", "bad_magic", "corrupt", "unknown_schema"], "").astype(object)

    # The records of each schema are read together; ``place`` tells where a message's fields went.
    place, found, total = np.full(n, -1), {name: [] for name in names}, 0
    for known, fields in schemas.items():
        rows = np.flatnonzero((error == "") & (schema_id == known))
        reader = RecordReader(data, start[rows] + HEADER_BYTES, end[rows])
        columns = {name: reader.read(kind) for name, kind in fields}
        sound = reader.ok & (reader.at == reader.end)
        place[rows] = np.where(sound, total + np.arange(len(rows)), -1)
        error[rows[~sound]] = "corrupt"
        total += len(rows)
        for name in names:
            found[name].append(columns[name])
    taken = pa.array(place, mask=place < 0)
    return [pa.array(schema_id, mask=~whole), *[pa.concat_arrays(found[name]).take(taken) for name in names],
            pa.array(error, pa.string(), mask=error == "")]


def decode_frames(df: DataFrame, value: str, schemas: dict[int, Fields], names: list[str]) -> DataFrame:
    """Add ``schema_id``, the fields called ``names`` whatever their order in the writer's
    schema, and ``error``.

    ``error`` is null when the message decodes and its body is used up exactly, else
    'tombstone', 'bad_magic', 'unknown_schema' or 'corrupt', checked in that order. A
    message too short for its header counts as corrupt.
    """
    kinds = dict(next(iter(schemas.values())))
    added = [T.StructField("schema_id", T.IntegerType()), *[T.StructField(c, SPARK_TYPES[kinds[c]]) for c in names],
             T.StructField("error", T.StringType())]
    schema = T.StructType([*df.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decode(batch.column(value), schemas, names)
            yield pa.RecordBatch.from_arrays([*batch.columns, *decoded], schema.names)

    return df.mapInArrow(run, schema)
