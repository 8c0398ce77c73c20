"""Stored records read under another record definition than the one they were written with.

Fields match by name, whatever their order. A field that only the record has is
skipped, one that only the new definition has takes its default. Whole numbers can
be read as wider ones or as doubles; a written null can only be read as null.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.config import subject_of
from eventide.functions import avro
from eventide.operators.topics import Registry, column_name, decode_topic

# Kinds of written values that each kind can take.
READABLE_AS = {"long": ("int", "long"), "double": ("int", "long", "double")}
SPARK_TYPES = {"long": "bigint", "int": "int", "double": "double", "boolean": "boolean", "string": "string"}


class Field(NamedTuple):
    name: str
    kind: str  # as in ``avro.parse_layout``
    has_default: bool
    default: object


def fields_of(definition: str) -> list[Field]:
    """Fields of an Avro record definition with their defaults."""
    declared = json.loads(definition)["fields"]
    return [
        Field(name, kind, "default" in field, field.get("default"))
        for (name, kind), field in zip(avro.parse_layout(definition), declared)
    ]


def _read(field: Field, layouts: dict[int, tuple], written: set[str]) -> tuple[Column, Column]:
    """(readable, value) of a field in records of all the ``layouts``, by their schema id."""
    kind = field.kind.lstrip("?")
    readable, value = F.lit(True), F.lit(field.default).cast(SPARK_TYPES[kind])
    column = F.col(column_name(field.name)) if field.name in written else None
    for schema_id, layout in layouts.items():
        before = dict(layout).get(field.name)
        if before is None:
            continue
        fits = F.lit(before.lstrip("?") in READABLE_AS.get(kind, (kind,))) | column.isNull()
        if not field.kind.startswith("?"):
            fits = fits & column.isNotNull()
        own = F.col("schema_id") == schema_id
        readable = F.when(own, fits).otherwise(readable)
        value = F.when(own & fits, column.try_cast(SPARK_TYPES[kind])).otherwise(value)
    return readable, value


def read_under(raw: DataFrame, registry: Registry, topic: str, definition: str) -> DataFrame:
    """Accepted records of ``topic`` with the fields of ``definition``, all null where one can't be read.

    Raises ValueError, before anything is read, if a field that some registered
    definition lacks has no default.
    """
    layouts = registry.layouts(subject_of(topic))
    fields = fields_of(definition)
    for field in fields:
        if not field.has_default and any(field.name not in dict(layout) for layout in layouts.values()):
            raise ValueError(f"the new field {field.name!r} has no default")
    accepted = decode_topic(raw, registry, topic).where(F.col("value_reason").isNull())
    written = {name for layout in layouts.values() for name, _ in layout}
    read = {column_name(field.name): _read(field, layouts, written) for field in fields}
    readable = F.lit(True)
    for fits, _ in read.values():
        readable = readable & fits
    values = [F.when(readable, value).alias(name) for name, (_, value) in read.items()]
    return accepted.select("kafka_partition", "kafka_offset", readable.alias("readable"), *values)
