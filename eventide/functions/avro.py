"""Avro binary encoding of flat records as Spark column expressions.

The codec covers the flat records of the payments topics: long, int, double,
boolean and string fields, and unions of null with one of those (null
branch first). Encoding is a single built-in expression per record,
evaluated in the JVM.

Encoding builds the record as one hex string and converts it to bytes once:
longs as zigzag variable-length integers (fewest bytes), doubles as 8 bytes
little-endian, booleans as one byte, strings as their UTF-8 length and bytes,
unions as the branch index followed by the value.

Decoding is the one step that runs as an Arrow-batched Python function (see
below): it reads values field by field from a start position and reports the
end position, null when the body is malformed.

A framed value is a zero byte, a 4-byte big-endian schema id and the body.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions import avro_columns

Layout = Sequence[tuple[str, str]]
HEADER_BYTES = 5
_PRIMITIVES = ("long", "int", "double", "boolean", "string")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- layouts


def parse_layout(definition: str) -> tuple[tuple[str, str], ...]:
    """Field layout of a flat Avro record schema given as JSON text.

    Returns (name, kind) pairs in wire order, kind being a primitive name or
    "?" plus a primitive name for a union of null and that type.
    """
    schema = json.loads(definition)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("expected an Avro record schema")
    out = []
    for field in schema["fields"]:
        t = field["type"]
        if isinstance(t, str) and t in _PRIMITIVES:
            out.append((field["name"], t))
        elif isinstance(t, list) and len(t) == 2 and t[0] == "null" and t[1] in _PRIMITIVES:
            out.append((field["name"], "?" + t[1]))
        else:
            raise ValueError(f"unsupported Avro field type {t!r} in {field['name']!r}")
    return tuple(out)


# ---------------------------------------------------------------- encoding


def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint_hex(value) -> Column:
    """Hex text of the zigzag variable-length encoding of a long."""
    v = _col(value).cast("long")
    z = F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(z, 7 * i)
        # Java masks shift distances to 6 bits, so the last byte never continues.
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != F.lit(0) if i < 9 else F.lit(False)
        byte = rest.bitwiseAND(F.lit(127)).bitwiseOR(F.when(more, F.lit(128)).otherwise(F.lit(0)))
        parts.append(_hex_byte(byte) if i == 0 else F.when(rest != F.lit(0), _hex_byte(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def _double_hex(value: Column) -> Column:
    bits = F.when(value.isNotNull(), F.reflect(
        F.lit("java.lang.Double"), F.lit("doubleToRawLongBits"), value.cast("double"))).cast("long")
    be = F.lpad(F.hex(bits), 16, "0")
    return F.concat(*[be.substr(15 - 2 * i, 2) for i in range(8)])


def _string_hex(value: Column) -> Column:
    data = F.encode(value, "UTF-8")
    return F.concat(varint_hex(F.octet_length(data)), F.hex(data))


def _value_hex(kind: str, value: Column) -> Column:
    if kind in ("long", "int"):
        return varint_hex(value)
    if kind == "double":
        return _double_hex(value)
    if kind == "boolean":
        return F.when(value, F.lit("01")).when(~value, F.lit("00"))
    if kind == "string":
        return _string_hex(value)
    raise ValueError(kind)


def body_hex(layout: Layout, values: dict[str, Column]) -> Column:
    """Hex text of a record body; ``values`` maps field names to columns."""
    parts = []
    for name, kind in layout:
        v = values[name]
        if kind.startswith("?"):
            parts.append(F.when(v.isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), _value_hex(kind[1:], v))))
        else:
            parts.append(_value_hex(kind, v))
    return F.concat(*parts)


def encode_framed(layout: Layout, values: dict[str, Column], schema_id) -> Column:
    """Framed value: byte 0, 4-byte big-endian schema id, Avro body."""
    sid = F.lpad(F.hex(_col(schema_id).cast("long")), 8, "0") if not isinstance(schema_id, int) \
        else F.lit(f"{schema_id:08X}")
    return F.unhex(F.concat(F.lit("00"), sid, body_hex(layout, values)))


def encode_body(layout: Layout, values: dict[str, Column]) -> Column:
    return F.unhex(body_hex(layout, values))


# ---------------------------------------------------------------- decoding
#
# Every field's position depends on the lengths of the fields before it. As
# column expressions that chain grows with every field and defeats predicate
# pushdown, so an Arrow function decodes whole batches, field by field (see
# ``avro_columns``); Spark still partitions the work and no row leaves its task.

_SPARK_TYPES = {"long": "bigint", "int": "int", "double": "double", "boolean": "boolean", "string": "string"}


def _ship_by_value() -> None:
    """Send the reader's code with the function, so executors need no install of the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[avro_columns.__name__])


def decoder(layouts: Sequence[Layout], start: int = HEADER_BYTES):
    """Arrow-batched column function (layout index, value bytes) -> struct(fields..., _avro_end).

    The struct holds the union of all layouts' fields (a field name must have
    one type across layouts); a row fills the fields of its own layout, and a
    null layout index decodes nothing.
    """
    layouts = [tuple(lay) for lay in layouts]
    names: list[str] = []
    kinds: dict[str, str] = {}
    for lay in layouts:
        for name, kind in lay:
            base = kind.lstrip("?")
            if kinds.setdefault(name, base) != base:
                raise ValueError(f"field {name!r} has two types")
            if name not in names:
                names.append(name)
    ddl = ", ".join(f"`{n}` {_SPARK_TYPES[kinds[n]]}" for n in names)
    fields = {n: kinds[n] for n in names}
    _ship_by_value()
    read_batch = avro_columns.read_batch

    @F.arrow_udf(f"{ddl}, `_avro_end` int")
    def decode(which: pa.Array, values: pa.Array) -> pa.Array:
        return read_batch(which, values, layouts, start, fields)

    # Marked non-deterministic only so that the optimizer neither pushes filters
    # on decoded fields below it nor copies the call into them: each value is
    # decoded once. The function itself is deterministic.
    return decode.asNondeterministic(), names


def decode_layouts(df: DataFrame, layouts: Sequence[Layout], which: Column, value: str = "value",
                   start: int = HEADER_BYTES) -> DataFrame:
    """Decode each row's Avro body with ``layouts[which]`` (null: not decoded).

    Adds the union of the layouts' fields, ``_avro_end`` (the position after
    the record, null when the body is malformed: it ends early, a union index
    is not 0 or 1, a string length is negative or a string is not valid
    UTF-8) and ``_avro_size`` (the value's length). A record decodes
    completely when ``_avro_end == _avro_size``.
    """
    dec, names = decoder(layouts, start)
    parsed = df.withColumn("_avro", dec(which, F.col(value))).withColumn("_avro_size", F.octet_length(value))
    return parsed.select(*df.columns, "_avro_size",
                         *[F.col("_avro")[c].alias(c) for c in names + ["_avro_end"]])


def decode_layout(df: DataFrame, layout: Layout, value: str = "value", start: int = HEADER_BYTES) -> DataFrame:
    """Decode every row's Avro body of ``value`` with one layout (see ``decode_layouts``)."""
    return decode_layouts(df, [layout], F.lit(0), value, start)


def header_schema_id(value) -> Column:
    """Schema id of a framed value (4-byte big-endian signed), null under 5 bytes."""
    v = _col(value)
    unsigned = F.conv(F.hex(v.substr(2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)
    return F.when(F.octet_length(v) >= HEADER_BYTES, signed.cast("int"))


def header_magic(value) -> Column:
    """First byte of the value, null when empty."""
    v = _col(value)
    return F.when(F.octet_length(v) >= 1, F.conv(F.hex(v.substr(1, 1)), 16, 10).cast("int"))
