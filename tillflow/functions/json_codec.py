"""JSON payloads: decode to typed columns, encode to text, and classify bad payloads.

All of these are Spark built-ins (``from_json``, ``to_json``) applied column-wise,
so they run inside the JVM on batch and streaming input alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's JSON reader accepts single-quoted strings by default; standard JSON does not.
JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Field of the element that is put behind a payload to see that it ends there.
END = "_end"


def payload_text(col: Column | str) -> Column:
    """Read a binary payload as UTF-8 text; null for null and for bytes that are not valid UTF-8."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_validate_utf8(c.cast("string"))


def decode_json(col: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of ``schema``, permissively but strict in types.

    Field names are case-sensitive and unknown fields are ignored. A field of
    the wrong JSON type becomes null while the others are kept; a number or a
    truth value is no text. Text that is not one well-formed object gives a
    null struct whatever fields are asked for, also where the parser could
    read some of them before the fault. One parse does all of this.
    """
    text = F.col(col) if isinstance(col, str) else col
    return _once(_whole_object(text, _undecided(schema)), lambda found: _typed(found, schema))


def is_json_object(text: Column) -> Column:
    """True when ``text`` holds one well-formed JSON object, false otherwise, null for null."""
    return F.when(text.isNotNull(), _whole_object(text, T.StructType()).isNotNull())


def _whole_object(text: Column, schema: T.StructType) -> Column:
    """The object that ``text`` holds, or null.

    The parser stops at the end of the first value, so the text is parsed as
    the first of two elements of a list: what follows it must then fit as well.
    """
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.BooleanType())]))
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":true}}]')), marked, JSON_OPTIONS)
    return _once(pair, lambda found: F.when((F.size(found) == 2) & F.get(found, F.lit(1))[END], F.get(found, F.lit(0))))


def whole_value(text: Column) -> Column:
    """The one JSON value that ``text`` holds, as a variant, or null."""
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":true}}]')), "array<variant>", JSON_OPTIONS)
    ended = lambda found: (F.size(found) == 2) & F.try_variant_get(F.get(found, F.lit(1)), f"$.{END}", "boolean")
    return _once(pair, lambda found: F.when(ended(found), F.get(found, F.lit(0))))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` reads it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _undecided(kind: T.DataType) -> T.DataType:
    """The type with every text left as a variant, which knows whether the JSON value was one."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _undecided(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_undecided(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _typed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda element: _typed(element, kind.elementType))
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def bad_payload_reason(value: Column) -> Column:
    """Why a binary payload cannot be decoded at all: 'null', 'empty', 'malformed', or null when it can."""
    text = payload_text(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~F.coalesce(is_json_object(text), F.lit(False)), F.lit("malformed"))
    )


def encode_json(*cols: Column) -> Column:
    """Pack columns under their own names into a JSON object, null fields left out.

    Doubles are written in Java's shortest round-trip form (``1.2345678E7``),
    and NaN as the string ``"NaN"``.
    """
    return F.to_json(F.struct(*cols))
