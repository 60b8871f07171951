"""Framed binary records of any schema, encoded and decoded a whole Arrow batch at a time.

A schema is JSON text, as a schema registry stores it: a record with fields of primitive
types, logical types (decimal, date, timestamps), enums, fixed-size bytes, unions, arrays,
maps and further records. It is compiled once into a :class:`Kind` for each field, which
reads and writes that field of all messages at once with numpy.

Writers change their schemas over time, so each message names the one that it was written
with. :func:`decode_messages` matches the fields by name to those that the reader wants.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from .avro import HEADER_BYTES, RecordReader, _binary, _is_utf8, varint_bytes

Schema = str | dict | list
#: Types that are numbers, from narrow to wide. A reader may ask for a wider one than was written.
NUMBERS = {"int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "double": pa.float64()}
TIMESTAMPS = {"timestamp-millis": ("UTC", 1000), "timestamp-micros": ("UTC", 1),
              "local-timestamp-millis": (None, 1000), "local-timestamp-micros": (None, 1)}
NO_BYTES = pa.scalar(b"", pa.binary())


class Reader(RecordReader):
    """Reads many records side by side, or some of them apart from the others."""

    def pick(self, rows: np.ndarray) -> Reader:
        part = Reader(self.data, self.at[rows], self.end[rows])
        part.ok = self.ok[rows]
        return part

    def put(self, rows: np.ndarray, part: Reader) -> None:
        """Go on behind what ``part``, picked from ``rows``, has read."""
        self.at[rows], self.ok[rows] = part.at, part.ok

    def bytes(self, size: np.ndarray) -> pa.Array:
        """The next ``size`` bytes of each record."""
        fits = (size >= 0) & (size <= self.end - self.at)
        size = np.where(self.ok & fits, size, 0)
        before = np.cumsum(size) - size
        found = _binary(self.data[np.repeat(self.at - before, size) + np.arange(size.sum())], size)
        self._advance(size, fits)
        return found


@dataclass
class Kind:
    """A compiled type: its Arrow type, and how to read and write it."""

    arrow: pa.DataType
    read: Callable[[Reader], pa.Array]
    write: Callable[[pa.Array], pa.Array]  # the bytes of each value; nulls give null


def _join(parts: list[pa.Array]) -> pa.Array:
    return pc.binary_join_element_wise(*parts, NO_BYTES) if len(parts) > 1 else parts[0]


def _values(column: pa.Array, kind: str) -> np.ndarray:
    return column.fill_null(0).to_numpy(zero_copy_only=False).astype(kind)


def _where_valid(column: pa.Array, data: pa.Array) -> pa.Array:
    return pc.if_else(column.is_valid(), data, pa.scalar(None, pa.binary()))


def _varint(arrow: pa.DataType, factor: int = 1) -> Kind:
    """A whole number, or a point in time in ``factor`` of the Arrow type's units."""
    plain = pa.int32() if arrow in (pa.int32(), pa.date32()) else pa.int64()

    def read(reader: Reader) -> pa.Array:
        found = reader.varint()
        if plain == pa.int32():
            reader.ok &= found == found.astype(np.int32)
        return pa.array((found * factor).astype(plain.to_pandas_dtype())).cast(arrow)

    return Kind(arrow, read, lambda c: _where_valid(c, varint_bytes(_values(c.cast(plain), "i8") // factor)))


def _floating(name: str) -> Kind:
    width = {"float": "<f4", "double": "<f8"}[name]

    def write(column: pa.Array) -> pa.Array:
        raw = np.ascontiguousarray(_values(column, width))
        return _where_valid(column, _binary(raw.view(np.uint8), np.full(len(raw), raw.itemsize)))

    return Kind(NUMBERS[name], lambda reader: pa.array(reader.fixed(name)), write)


def _boolean() -> Kind:
    def read(reader: Reader) -> pa.Array:
        found = reader._peek(1).ravel()
        reader._advance(1, (found < 2) & (reader.at < reader.end))
        return pa.array(found == 1)

    return Kind(pa.bool_(), read, lambda c: _where_valid(c, _binary(_values(c.cast(pa.uint8()), "u1"), np.ones(len(c), np.int64))))


def _sized(arrow: pa.DataType, size: int | None = None) -> Kind:
    """Text or bytes with their length before them, or bytes of a fixed ``size``."""
    def read(reader: Reader) -> pa.Array:
        found = reader.bytes(reader.varint() if size is None else np.full(len(reader.at), size))
        if arrow != pa.string():
            return found
        try:
            return found.cast(arrow)
        except pa.ArrowInvalid:  # at least one is not UTF-8: find out which
            readable = [_is_utf8(t) for t in found.to_pylist()]
            reader.ok &= readable
            return pc.if_else(pa.array(readable), found, NO_BYTES).cast(arrow)

    def write(column: pa.Array) -> pa.Array:
        data = column.cast(pa.binary())
        lengths = pc.binary_length(data)
        if size is None:
            return _join([varint_bytes(_values(lengths, "i8")), data])
        if pc.any(pc.not_equal(lengths, size)).as_py():
            raise ValueError(f"bytes of a fixed type must have {size} bytes")
        return data

    return Kind(arrow, read, write)


def _decimal(precision: int, scale: int, raw: Kind, size: int | None) -> Kind:
    """A decimal as the big-endian bytes of its unscaled value. One beyond its precision is read as null."""
    arrow, widest = pa.decimal128(precision, scale), pa.decimal128(38, scale)
    largest = pa.scalar(Decimal((0, (9,) * precision, -scale)), widest)

    def read(reader: Reader) -> pa.Array:
        column = raw.read(reader)
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data, sizes = np.frombuffer(column.buffers()[2] or b"\0", np.uint8), np.diff(ends)
        reader.ok &= (sizes > 0) & (sizes <= 16)
        if not len(data):
            data = np.zeros(1, np.uint8)
        sign = np.where(data[np.minimum(ends[:-1], len(data) - 1)] > 127, 255, 0).astype(np.uint8)
        places = ends[1:, None] - 1 - np.arange(16)
        digits = np.where(places >= ends[:-1, None], data[np.clip(places, 0, len(data) - 1)], sign[:, None])
        found = pa.Array.from_buffers(widest, len(column), [None, pa.py_buffer(np.ascontiguousarray(digits, np.uint8))])
        return pc.if_else(pc.less_equal(pc.abs(found), largest), found, pa.scalar(None, widest)).cast(arrow)

    def write(column: pa.Array) -> pa.Array:
        column = column.cast(arrow)
        data = np.frombuffer(column.buffers()[1], np.uint8).reshape(-1, 16)[column.offset:column.offset + len(column), ::-1]
        # Leading bytes that only repeat the sign are left out.
        repeats = (data[:, :-1] == np.where(data[:, :1] > 127, 255, 0)) & ((data[:, 1:] ^ data[:, :1]) < 128)
        sizes = 16 - np.logical_and.accumulate(repeats, axis=1).sum(axis=1) if size is None else np.full(len(data), size)
        return raw.write(_where_valid(column, _binary(data[np.arange(16) >= 16 - sizes[:, None]], sizes)))

    return Kind(arrow, read, write)


def _enum(symbols: list[str]) -> Kind:
    names = pa.array(symbols, pa.string())

    def read(reader: Reader) -> pa.Array:
        found = reader.varint()
        reader.ok &= (found >= 0) & (found < len(symbols))
        return names.take(pa.array(np.where(reader.ok, found, 0)))

    def write(column: pa.Array) -> pa.Array:
        found = pc.index_in(column, names)
        if found.null_count > column.null_count:
            raise ValueError(f"values must be among {symbols}")
        return _where_valid(column, varint_bytes(_values(found, "i8")))

    return Kind(pa.string(), read, write)


def _record(fields: list[tuple[str, Kind]]) -> Kind:
    arrow = pa.struct([(name, kind.arrow) for name, kind in fields])

    def read(reader: Reader) -> pa.Array:
        return pa.StructArray.from_arrays([kind.read(reader) for _, kind in fields], fields=list(arrow)) if fields else \
            pa.array([{}] * len(reader.at), arrow)

    def write(column: pa.Array) -> pa.Array:
        parts = [kind.write(pc.struct_field(column, i).cast(kind.arrow)) for i, (_, kind) in enumerate(fields)]
        return _where_valid(column, _join(parts or [pa.array([b""] * len(column), pa.binary())]))

    return Kind(arrow, read, write)


def _union(branches: list[Kind]) -> Kind:
    """One of several types, told by its number. A null and one other type are that type with nulls.

    Several numbers become the widest of them. Other mixtures become a struct with one member for each type.
    """
    others = [b for b in branches if b.arrow != pa.null()]
    kinds = {b.arrow for b in others}
    mixed = len(others) > 1 and not kinds <= set(NUMBERS.values())
    if mixed:
        arrow = pa.struct([(f"member{i}", b.arrow) for i, b in enumerate(others)])
    else:
        arrow = pa.null() if not others else others[0].arrow if len(others) == 1 else \
            pa.int64() if kinds <= {pa.int32(), pa.int64()} else pa.float64()

    def fit(branch: Kind, found: pa.Array) -> pa.Array:
        if not mixed or branch.arrow == pa.null():
            return found.cast(arrow) if branch.arrow != pa.null() else pa.nulls(len(found), arrow)
        return pa.StructArray.from_arrays([found if b is branch else pa.nulls(len(found), b.arrow) for b in others], fields=list(arrow))

    def read(reader: Reader) -> pa.Array:
        chosen = reader.varint()
        reader.ok &= (chosen >= 0) & (chosen < len(branches))
        place, parts, total = np.full(len(chosen), -1), [], 0
        for number, branch in enumerate(branches):
            rows = np.flatnonzero(reader.ok & (chosen == number))
            part = reader.pick(rows)
            parts.append(fit(branch, branch.read(part)))
            reader.put(rows, part)
            place[rows] = total + np.arange(len(rows))
            total += len(rows)
        return pa.concat_arrays(parts).take(pa.array(place, mask=place < 0))

    def write(column: pa.Array) -> pa.Array:
        """The first branch that holds a value is taken; a null needs a branch for nulls."""
        found = pa.nulls(len(column), pa.binary())
        for number, branch in enumerate(branches):
            header = varint_bytes(np.full(len(column), number))
            if branch.arrow == pa.null():
                found = pc.coalesce(found, pc.if_else(column.is_null(), header, pa.scalar(None, pa.binary())))
            elif mixed:
                member = pc.struct_field(column, others.index(branch))
                found = pc.coalesce(found, _join([header, branch.write(member)]))
            elif branch.arrow == arrow:
                found = pc.coalesce(found, _join([header, branch.write(column)]))
        return found

    return Kind(arrow, read, write)


def _items(item: Kind, as_map: bool) -> Kind:
    """Arrays and maps: blocks of items, each with their number before them, and an empty one at the end."""
    arrow = pa.map_(item.arrow[0].type, item.arrow[1].type) if as_map else pa.list_(item.arrow)

    def read(reader: Reader) -> pa.Array:
        left, unfinished = np.zeros(len(reader.at), np.int64), reader.ok.copy()
        owners, values = [np.empty(0, np.int64)], [pa.nulls(0, item.arrow)]
        while True:
            rows = np.flatnonzero(unfinished & reader.ok & (left == 0))
            block = reader.pick(rows)
            count = block.varint()
            with_size = np.flatnonzero(count < 0)  # such a block also tells its size, for readers that skip it
            sizes = block.pick(with_size)
            sizes.varint()
            block.put(with_size, sizes)
            count = np.abs(count)
            block.ok &= count <= block.end - block.at
            reader.put(rows, block)
            left[rows], unfinished[rows] = count, count > 0
            rows = np.flatnonzero(unfinished & reader.ok)
            if not len(rows):
                break
            part = reader.pick(rows)
            values.append(item.read(part))
            owners.append(rows)
            reader.put(rows, part)
            left[rows] -= 1
        owner = np.concatenate(owners)
        flat = pa.concat_arrays(values).take(pa.array(np.argsort(owner, kind="stable")))
        ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(left)))]).astype(np.int32))
        return pa.MapArray.from_arrays(ends, flat.field(0), flat.field(1)) if as_map else pa.ListArray.from_arrays(ends, flat)

    def write(column: pa.Array) -> pa.Array:
        items = column.cast(pa.list_(item.arrow)) if as_map else column
        sizes = _values(pc.list_value_length(items), "i8")
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, item.write(items.flatten())), b"")
        count = pc.if_else(pa.array(sizes > 0), varint_bytes(sizes), NO_BYTES)
        return _where_valid(column, _join([count, joined, varint_bytes(np.zeros(len(sizes), np.int64))]))

    return Kind(arrow, read, write)


def compile_schema(schema: Schema, named: dict[str, Kind | None] | None = None, space: str = "") -> Kind:
    """The :class:`Kind` of a schema, given as parsed JSON. A record cannot hold itself, as no table type can."""
    named = {} if named is None else named
    if isinstance(schema, list):
        return _union([compile_schema(s, named, space) for s in schema])
    if isinstance(schema, str):
        schema = {"type": schema}
    name, logical = schema["type"], schema.get("logicalType")
    if not isinstance(name, str):
        return compile_schema(name, named, space)
    if name in ("record", "enum", "fixed", "error"):
        space = schema.get("namespace", space)
        full = schema["name"] if "." in schema["name"] or not space else f"{space}.{schema['name']}"
        space = full.rpartition(".")[0]
        named[full] = None
        if name == "fixed":
            kind = _sized(pa.binary(), schema["size"])
            if logical == "decimal":
                kind = _decimal(schema["precision"], schema.get("scale", 0), kind, schema["size"])
        else:
            kind = _enum(schema["symbols"]) if name == "enum" else _record(
                [(f["name"], compile_schema(f["type"], named, space)) for f in schema["fields"]])
        named[full] = kind
        return kind
    if name == "array":
        return _items(compile_schema(schema["items"], named, space), as_map=False)
    if name == "map":
        return _items(_record([("key", _sized(pa.string())), ("value", compile_schema(schema["values"], named, space))]), as_map=True)
    if name == "bytes" and logical == "decimal":
        return _decimal(schema["precision"], schema.get("scale", 0), _sized(pa.binary()), None)
    if name == "long" and logical in TIMESTAMPS:
        zone, factor = TIMESTAMPS[logical]
        return _varint(pa.timestamp("us", zone), factor)
    if name == "int" and logical == "date":
        return _varint(pa.date32())
    if name in ("int", "long"):
        return _varint(NUMBERS[name])
    if name in ("float", "double"):
        return _floating(name)
    if name == "boolean":
        return _boolean()
    if name in ("string", "bytes"):
        return _sized(pa.string() if name == "string" else pa.binary())
    if name == "null":
        return Kind(pa.null(), lambda reader: pa.nulls(len(reader.at)), lambda c: pa.array([b""] * len(c), pa.binary()))
    kind = named.get(name) or named.get(f"{space}.{name}")
    if kind is None:
        raise ValueError(f"unknown type, or a record within itself: {name}")
    return kind


def spark_schema(schema: str) -> T.StructType:
    """The columns of a record schema, given as JSON text."""
    return from_arrow_type(compile_schema(json.loads(schema)).arrow)


def _fits(written: pa.DataType, wanted: pa.DataType) -> bool:
    """Whether a reader can have values of the type ``wanted`` from those that were written."""
    numbers = list(NUMBERS.values())
    if written == wanted or written == pa.null():
        return True
    if wanted in numbers:
        return written in numbers and numbers.index(written) < numbers.index(wanted) or (
            pa.types.is_decimal(written) and wanted == pa.float64())
    if pa.types.is_struct(written) and pa.types.is_struct(wanted):
        names = {f.name: f.type for f in written}
        return all(f.name not in names or _fits(names[f.name], f.type) for f in wanted)
    if pa.types.is_map(written) and pa.types.is_map(wanted):
        return _fits(written.key_type, wanted.key_type) and _fits(written.item_type, wanted.item_type)
    if pa.types.is_list(written) and pa.types.is_list(wanted):
        return _fits(written.value_type, wanted.value_type)
    return {written, wanted} == {pa.string(), pa.binary()} or pa.types.is_decimal(written) and pa.types.is_decimal(wanted) and (
        wanted.scale >= written.scale and wanted.precision - wanted.scale >= written.precision - written.scale)


def _convert(column: pa.Array, wanted: pa.DataType) -> pa.Array:
    """``column`` as the type ``wanted``; fields of records are matched by name."""
    if column.type == wanted:
        return column
    if pa.types.is_null(column.type):
        return pa.nulls(len(column), wanted)
    if pa.types.is_struct(wanted):
        places = {f.name: i for i, f in enumerate(column.type)}
        parts = [_convert(pc.struct_field(column, places[f.name]), f.type) if f.name in places else pa.nulls(len(column), f.type)
                 for f in wanted]
        return pa.StructArray.from_arrays(parts, fields=list(wanted), mask=column.is_null())
    if pa.types.is_list(wanted):
        ends = pa.array(np.concatenate([[0], np.cumsum(_values(pc.list_value_length(column), "i8"))]).astype(np.int32))
        return pa.ListArray.from_arrays(ends, _convert(column.flatten(), wanted.value_type), mask=column.is_null())
    if pa.types.is_binary(column.type) and wanted == pa.string():
        return pc.if_else(pa.array([t is None or _is_utf8(t) for t in column.to_pylist()]), column, pa.scalar(None, pa.binary())).cast(wanted)
    if pa.types.is_decimal(column.type) and wanted == pa.float64():
        return column.cast(pa.string()).cast(wanted)  # the direct way does not always give the nearest double
    return column.cast(wanted, safe=False)


def encode_messages(df: DataFrame, schema: str, schema_id: int, out: str = "value", columns: dict[str, str] | None = None) -> DataFrame:
    """Add ``out``: each row as a framed message of the record ``schema`` (JSON text), whose id is ``schema_id``.

    Fields are taken from the columns of their names, or from those that ``columns`` names for
    them. A row with a null where the schema has no null gets a null message.
    """
    record = compile_schema(json.loads(schema))
    header = pa.scalar(b"\0" + (schema_id & 0xFFFFFFFF).to_bytes(4, "big"), pa.binary())
    sources = [(columns or {}).get(f.name, f.name) for f in record.arrow]
    kept = df.select(*[c for c in df.columns if c != out or c in sources])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pa.StructArray.from_arrays([_convert(batch.column(c), f.type) for c, f in zip(sources, record.arrow)], fields=list(record.arrow))
            message = pc.binary_join_element_wise(header, record.write(row), NO_BYTES)
            yield pa.RecordBatch.from_arrays([*batch.columns, message], [*batch.schema.names, out])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(out, T.BinaryType())]))


def _decode(value: pa.Array, writers: dict[int, Kind], wanted: pa.StructType, defaults: dict) -> list[pa.Array]:
    """Schema id, the wanted fields and the error of each framed message."""
    n = len(value)
    ends = np.frombuffer(value.buffers()[1], np.int32)[value.offset: value.offset + n + 1] if n else np.zeros(1, np.int32)
    data = np.frombuffer(value.buffers()[2] or b"", np.uint8)
    null = value.is_null().to_numpy(zero_copy_only=False)
    start, end = ends[:-1].astype(np.int64), np.where(null, ends[:-1], ends[1:]).astype(np.int64)
    header = Reader(data, start, end)._peek(HEADER_BYTES)
    whole = end - start >= HEADER_BYTES
    schema_id = np.ascontiguousarray(header[:, 1:]).view(">i4").ravel().astype(np.int32)
    error = np.select([null, (end == start) | (header[:, 0] != 0), ~whole, ~np.isin(schema_id, list(writers))],
                      ["tombstone", "bad_magic", "corrupt", "unknown_schema"], "").astype(object)
    place, found, total = np.full(n, -1), [pa.nulls(0, wanted)], 0
    for known, kind in writers.items():
        rows = np.flatnonzero((error == "") & (schema_id == known))
        reader = Reader(data, start[rows] + HEADER_BYTES, end[rows])
        record = kind.read(reader)
        sound = reader.ok & (reader.at == reader.end)
        fields = {f.name: record.field(i) for i, f in enumerate(kind.arrow)}
        parts = [_convert(fields[f.name], f.type) if f.name in fields else
                 pa.array([defaults.get(f.name)] * len(rows), f.type) for f in wanted]
        found.append(pa.StructArray.from_arrays(parts, fields=list(wanted)))
        place[rows] = np.where(sound, total + np.arange(len(rows)), -1)
        error[rows[~sound]] = "corrupt"
        total += len(rows)
    rows = pa.concat_arrays(found).take(pa.array(place, mask=place < 0))
    return [pa.array(schema_id, mask=~whole), *[pc.struct_field(rows, i) for i in range(len(wanted))],
            pa.array(error, pa.string(), mask=error == "")]


def decode_messages(df: DataFrame, writers: dict[int, str], reader: T.StructType | str, value: str = "value",
                    defaults: dict | None = None) -> DataFrame:
    """Add ``schema_id``, the columns of ``reader`` and ``error`` for the framed messages in ``value``.

    ``writers`` has the record schema (JSON text) of each id that a message can name. ``reader``
    has the wanted columns, which are found by name in every writer's schema. Fields that no
    reader wants are skipped, and a column that the writer lacks has its value in ``defaults``, or null. Numbers
    can be read as wider ones, decimals as doubles, and text as bytes or back. Any other
    difference of types is refused at once, with a ``TypeError``.

    ``error`` is null when the message decodes and its body is used up exactly, else
    'tombstone', 'bad_magic', 'unknown_schema' or 'corrupt', checked in that order.
    """
    columns = reader if isinstance(reader, T.StructType) else T.StructType.fromDDL(reader)
    wanted = pa.struct([(f.name, to_arrow_type(f.dataType)) for f in columns])
    kinds = {schema_id: compile_schema(json.loads(schema)) for schema_id, schema in writers.items()}
    for schema_id, kind in kinds.items():
        for f in kind.arrow:
            at = wanted.get_field_index(f.name)
            if at >= 0 and not _fits(f.type, wanted[at].type):
                raise TypeError(f"{f.name} of schema {schema_id} is {f.type}, which cannot be read as {wanted[at].type}")
    added = [T.StructField("schema_id", T.IntegerType()), *[T.StructField(f.name, f.dataType) for f in columns], T.StructField("error", T.StringType())]
    result = T.StructType([*df.schema.fields, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *_decode(batch.column(value), kinds, wanted, defaults or {})], result.names)

    return df.mapInArrow(run, result)
