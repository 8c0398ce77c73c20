"""Keyed JSON lines: ``<long key>:<JSON object>``, as console producers read them.

Nullable fields are JSON null or wrapped in an object naming their type,
``{"string": "PL"}`` or ``{"long": 7}``. Every line is either loaded into a
typed row or rejected with the first reason it fails:

* ``blank``: nothing left after one trailing carriage return is removed;
* ``no_separator``: no colon;
* ``bad_key``: the text before the first colon, ASCII spaces trimmed, is not
  a signed 64-bit decimal;
* ``bad_json``: the rest is not exactly one JSON object;
* ``schema_mismatch``: a field is missing, a union is not wrapped, or a value
  has the wrong JSON type. Extra fields are ignored.

JSON is parsed into Spark's VARIANT type, which keeps JSON types exact
(integers, decimals, strings and objects stay distinct), so the type checks
are plain expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import setting

# JSON types a field accepts, as reported by schema_of_variant.
_PRIMITIVE_TYPES = {
    "long": ("BIGINT",),
    "number": ("BIGINT", "DOUBLE", "DECIMAL"),
    "boolean": ("BOOLEAN",),
    "string": ("STRING",),
}
_UNION_TYPES = {"string": "OBJECT<string: STRING>", "long": "OBJECT<long: BIGINT>"}
_SPARK_TYPES = {"long": "bigint", "number": "double", "boolean": "boolean", "string": "string"}

# Field specs: (JSON name, output column, kind); "?" marks a wrapped union of null and the type.
USER_FIELDS = (("id", "id", "long"), ("email", "email", "?string"), ("phoneNumber", "phone_number", "?string"))
TRANSACTION_FIELDS = (
    ("id", "id", "long"), ("amount", "amount", "number"), ("outgoing", "outgoing", "boolean"),
    ("type", "type", "string"), ("country", "country", "?string"), ("userId", "user_id", "?long"),
)


def _type_ok(t: Column, kind: str) -> Column:
    """Whether a field whose JSON type is ``t`` (null when missing, VOID for null) fits ``kind``."""
    if kind.startswith("?"):
        return t.isNotNull() & ((t == F.lit("VOID")) | (t == F.lit(_UNION_TYPES[kind[1:]])))
    ok = F.lit(False)
    for a in _PRIMITIVE_TYPES[kind]:
        ok = ok | (t.startswith(a) if a == "DECIMAL" else t == F.lit(a))
    return t.isNotNull() & ok


def _field_value(v: Column, name: str, kind: str) -> Column:
    if kind.startswith("?"):
        base = kind[1:]
        return F.try_variant_get(v, f"$.{name}.{base}", _SPARK_TYPES[base])
    return F.try_variant_get(v, f"$.{name}", _SPARK_TYPES[kind])


def parse_keyed_lines(lines: DataFrame, fields, line: str = "line") -> DataFrame:
    """Add ``key``, typed field columns and ``reason`` (null for loaded lines).

    Of a name that an object repeats, the last value counts.
    """
    with setting(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return _parse_keyed_lines(lines, fields, line)


def _parse_keyed_lines(lines: DataFrame, fields, line: str) -> DataFrame:
    text = F.regexp_replace(F.col(line), "\r\\z", "")
    df = lines.withColumn("_text", text)
    t = F.col("_text")
    sep = F.instr(t, ":")
    key_text = F.trim(F.substring_index(t, ":", 1), F.lit(" "))
    rest = F.when(sep > 0, t.substr(sep + 1, F.length(t)))
    df = df.withColumn("_key_text", key_text).withColumn("_rest", rest)
    key_digits = F.col("_key_text").rlike("^-?[0-9]+\\z")
    key = F.when(key_digits, F.expr("try_cast(_key_text AS BIGINT)"))
    df = df.withColumn("key", key).withColumn("_v", F.try_parse_json(F.col("_rest")))
    v = F.col("_v")
    # parse_json stops after the first value; wrapping the text in brackets
    # makes any trailing text a syntax error or a second array element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("_rest"), F.lit("]")))
    # JSON allows spaces, tabs and line breaks around a value.
    trimmed = F.regexp_replace(F.col("_rest"), r"^[ \t\n\r]+|[ \t\n\r]+\z", "")
    one_object = (
        v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT<")
        & trimmed.startswith("{") & trimmed.endswith("}")
        & wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    )
    df = df.withColumn("_types", F.array(*[
        F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant")) for name, _, _ in fields]))
    schema_ok = F.lit(True)
    for i, (_, _, kind) in enumerate(fields):
        schema_ok = schema_ok & _type_ok(F.col("_types")[i], kind)
    df = df.withColumn("_one_object", one_object).withColumn("_schema_ok", schema_ok)
    reason = (
        F.when(t == F.lit(""), F.lit("blank"))
        .when(sep == 0, F.lit("no_separator"))
        .when(F.col("key").isNull(), F.lit("bad_key"))
        .when(~F.col("_one_object"), F.lit("bad_json"))
        .when(~F.col("_schema_ok"), F.lit("schema_mismatch"))
    )
    df = df.withColumn("reason", reason).drop("_one_object", "_schema_ok")
    for name, out, kind in fields:
        df = df.withColumn(out, F.when(F.col("reason").isNull(), _field_value(v, name, kind)))
    results = ["key", "reason"] + [out for _, out, _ in fields]
    keep = [c for c in lines.columns if c not in results]
    # The parsed results leave through a one-row generator: a filter on them
    # (loaded lines, rejects) then stays above the parse instead of being
    # pushed below it with the JSON parse copied into its condition.
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in results]))))


def format_keyed_line(key: Column, fields: list[tuple[str, Column, str]]) -> Column:
    """``<key>:<JSON>`` with fields in order; nullable fields wrapped by type, nulls kept."""
    parts = []
    for name, value, kind in fields:
        if kind.startswith("?"):
            value = F.when(value.isNotNull(), F.struct(value.alias(kind[1:])))
        parts.append(value.alias(name))
    obj = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return F.concat(key.cast("string"), F.lit(":"), obj)
