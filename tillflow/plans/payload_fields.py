"""What invoice payloads really hold, field by field, against the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.json_codec import payload_text, whole_value
from tillflow.functions.records import decode_once
from tillflow.schemas import INVOICE

OBJECT = "map<string,variant>"

# JSON types that fit a declared type; null fits every field.
FITTING = {
    "string": ["string"],
    "bigint": ["integer"],
    "int": ["integer"],
    "double": ["integer", "decimal"],
    "struct": ["object"],
    "array": ["array"],
}


# JSON type by the opening of a variant's type; whole numbers beyond 64 bits are decimals without a fraction.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
    "BIGINT": "integer",
    "DOUBLE": "decimal",
    "DECIMAL": "decimal",
} | {f"DECIMAL({digits},0": "integer" for digits in range(19, 39)}


def json_type(value: Column) -> Column:
    """Type of a JSON value: string, boolean, null, object, array, integer, or decimal (also NaN)."""
    return json_type_of(F.schema_of_variant(value))


def json_type_of(held: Column | str) -> Column:
    """The same from the name of a variant's type."""
    opening = F.regexp_extract(held, r"^(DECIMAL\((?:19|[23]\d),0|[A-Z]+)", 1)
    return F.element_at(F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair]), opening)


def payload_objects(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the ``body`` of every payload that is one whole JSON object, as a variant.

    Of a name that an object repeats, the last value counts; the session is
    set to read such objects.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = decode_once(records, keep, whole_value(payload_text(F.col("value"))), "body")
    return parsed.filter(F.schema_of_variant("body").startswith("OBJECT"))


def _fields(fields: Column, prefix: str = "") -> Column:
    """``type:path`` of every field of an object, an empty list if it is none."""
    seen = F.transform(F.map_entries(fields), lambda e: F.concat(json_type(e["value"]), F.lit(f":{prefix}"), e["key"]))
    return F.coalesce(seen, F.array().cast("array<string>"))


def _nested(fields: Column, field: T.StructField) -> Column:
    """``type:path`` of the fields inside a declared object, or inside each object of a declared list."""
    value, prefix = F.element_at(fields, field.name), f"{field.name}."
    if isinstance(field.dataType, T.StructType):
        return _fields(F.try_variant_get(value, "$", OBJECT), prefix)
    members = F.try_variant_get(value, "$", "array<variant>")
    found = F.flatten(F.transform(members, lambda m: _fields(F.try_variant_get(m, "$", OBJECT), prefix)))
    return F.coalesce(found, F.array().cast("array<string>"))


def _declared() -> dict[str, list[str]]:
    """Path of every declared field, with the JSON types that fit it."""
    inner = {f.name: f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else f.dataType for f in INVOICE.fields}
    paths = {f.name: f.dataType for f in INVOICE.fields}
    paths |= {f"{name}.{f.name}": f.dataType for name, kind in inner.items() if isinstance(kind, T.StructType) for f in kind.fields}
    return {path: FITTING[kind.simpleString().split("<")[0]] + ["null"] for path, kind in paths.items()}


def payload_schema_drift(records: DataFrame) -> DataFrame:
    """Every field and JSON type found in decodable payloads, since when, and whether the schema declares it.

    One row per path and type: the records that hold it at least once, their
    first and last arrival, and ``status``: 'unknown' for a path that is not
    declared (names are case-sensitive), 'expected' if the type fits, else
    'mistyped'. Each record sends its distinct pairs to a partial aggregation,
    so the shuffle carries a few rows per task.
    """
    parsed = payload_objects(records, ["timestamp"]).select("timestamp", F.explode(F.array(F.try_variant_get("body", "$", OBJECT))).alias("fields"))
    nested = [_nested(F.col("fields"), f) for f in INVOICE.fields if isinstance(f.dataType, (T.StructType, T.ArrayType))]
    # An inner explode would make Spark compute the list once more, to skip empty ones before it.
    seen = parsed.select("timestamp", F.explode_outer(F.array_distinct(F.concat(_fields(F.col("fields")), *nested))).alias("field"))
    found = seen.filter(F.col("field").isNotNull()).groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    kind = F.substring_index("field", ":", 1)
    path = F.substr("field", F.length(kind) + 2)
    found = found.select(path.alias("path"), kind.alias("json_type"), "records", "first_seen", "last_seen")
    declared = _declared()
    fits = F.lit(False)
    for path, kinds in declared.items():
        fits = fits | ((F.col("path") == path) & F.col("json_type").isin(kinds))
    status = F.when(~F.col("path").isin(list(declared)), "unknown").when(fits, "expected").otherwise("mistyped")
    return found.withColumn("status", status)
