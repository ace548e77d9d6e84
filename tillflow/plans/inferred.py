"""Load invoices without a declared schema: each field gets the type that nearly all of its values fit.

A value that does not fit is set aside with its place in the topic and is
null in the table, so it costs one cell and never changes a column's type.
Fields are those of the payload itself, of its ``DeliveryAddress`` and of the
objects in its ``InvoiceLineItems``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.plans.payload_fields import OBJECT, json_type, json_type_of, payload_objects

# In this order the first type that enough values fit is taken.
TYPES = ["boolean", "integer", "decimal", "string", "object", "array"]
TEXT = "text"
ENOUGH = 0.99
CASTS = {"boolean": "boolean", "integer": "bigint", "decimal": "double", "string": "string"}
ADDRESS, ITEMS = "DeliveryAddress", "InvoiceLineItems"


def _fits(kind: Column, found: Column | str) -> Column:
    found = F.lit(found) if isinstance(found, str) else found
    return (kind == found) | ((kind == "integer") & (found == "decimal")) | (found == TEXT)


def _values(fields: Column, prefix: str = "", position: Column | None = None) -> Column:
    """(path, position, value) of every field of an object."""
    place = F.lit(None).cast("int") if position is None else position
    one = lambda e: F.struct(F.concat(F.lit(prefix), e["key"]).alias("path"), place.alias("position"), e["value"].alias("value"))
    return F.transform(F.map_entries(fields), one)


def _items(body: Column) -> Column:
    return F.try_variant_get(body, f"$.{ITEMS}", "array<variant>")


def field_values(body: Column) -> Column:
    """Every value of an invoice, with the path of its field and its line item's index."""
    none = F.array().cast("array<struct<path:string,position:int,value:variant>>")
    address = F.coalesce(_values(F.try_variant_get(body, f"$.{ADDRESS}", OBJECT), f"{ADDRESS}."), none)
    item = lambda member, at: F.coalesce(_values(F.try_variant_get(member, "$", OBJECT), f"{ITEMS}.", at), none)
    items = F.coalesce(F.flatten(F.transform(_items(body), item)), none)
    return F.concat(_values(F.try_variant_get(body, "$", OBJECT)), address, items)


def found_types(objects: DataFrame) -> dict[str, str]:
    """The type of every path, over all of its values; one row per path comes to the driver, as for any table's schema."""
    values = objects.select(F.explode_outer(field_values(F.col("body"))).alias("v"))
    # The variant's own type first: there are few, and each is named once.
    seen = values.groupBy("v.path", F.schema_of_variant("v.value").alias("held")).count()
    seen = seen.select("path", json_type_of("held").alias("json_type"), "count").where("path is not null and json_type != 'null'")
    total, fit = F.sum("count"), lambda t: F.sum(F.when(_fits(F.col("json_type"), t), F.col("count")))
    found = F.coalesce(*[F.when(fit(t) >= total * ENOUGH, F.lit(t)) for t in TYPES], F.lit(TEXT))
    return {r["path"]: r["found"] for r in seen.groupBy("path").agg(found.alias("found")).orderBy("path").collect()}


def stray_values(objects: DataFrame, types: dict[str, str]) -> DataFrame:
    """The values that do not fit their path's type: partition, offset, path, position, json_type, found_type, value as JSON text."""
    if not types:
        types = {"": TEXT}
    of = F.create_map(*[F.lit(x) for pair in types.items() for x in pair])
    values = objects.select("partition", "offset", F.explode_outer(field_values(F.col("body"))).alias("v")).select("partition", "offset", "v.*")
    rows = values.withColumn("json_type", json_type(F.col("value"))).withColumn("found_type", F.element_at(of, F.col("path")))
    stray = rows.where((F.col("json_type") != "null") & ~_fits(F.col("json_type"), F.col("found_type")))
    return stray.select("partition", "offset", "path", "position", "json_type", "found_type", F.to_json("value").alias("value"))


def _cell(value: Column, kind: str) -> Column:
    """A value as its column's type, null if it does not fit; objects and lists without known fields as JSON text."""
    if kind in CASTS:
        held = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0) if kind == "decimal" else json_type(value)
        fitting = ["BIGINT", "DECIMAL", "DOUBLE"] if kind == "decimal" else [kind]
        return F.when(held.isin(fitting), F.try_variant_get(value, "$", CASTS[kind]))
    held = json_type(value)
    text = F.to_json(value)
    if kind == TEXT:
        return F.when(held == "string", F.try_variant_get(value, "$", "string")).when(held != "null", text)
    return F.when(held == kind, text)


def _columns(fields: Column, types: dict[str, str], prefix: str = "") -> list[Column]:
    """One column per field below ``prefix``; a name that another one has but for its case gets a number."""
    out, taken = [], set()
    for path, kind in types.items():
        name = path[len(prefix) :]
        if not path.startswith(prefix) or (not prefix and path.startswith((f"{ADDRESS}.", f"{ITEMS}."))):
            continue
        column, again = name or "_", 1
        while column.lower() in taken:
            again += 1
            column = f"{name}_{again}"
        taken.add(column.lower())
        value = F.element_at(fields, F.lit(name))
        inner = {p: k for p, k in types.items() if p.startswith(f"{path}.")} if not prefix and path in (ADDRESS, ITEMS) else {}
        if inner and (path, kind) == (ADDRESS, "object"):
            parts = F.try_variant_get(value, "$", OBJECT)
            cell = F.when(parts.isNotNull(), F.struct(*_columns(parts, inner, f"{path}.")))
        elif inner and (path, kind) == (ITEMS, "array"):
            cell = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda m: F.struct(*_columns(F.try_variant_get(m, "$", OBJECT), inner, f"{ITEMS}.")))
        else:
            cell = _cell(value, kind)
        out.append(cell.alias(column))
    return out


def typed_invoices(objects: DataFrame, types: dict[str, str]) -> DataFrame:
    """Every invoice with its topic coordinates and one column per field, of the type found for it."""
    fields = objects.select("partition", "offset", F.explode(F.array(F.try_variant_get("body", "$", OBJECT))).alias("fields"))
    return fields.select(F.struct("partition", "offset").alias("record"), *_columns(F.col("fields"), types))


def infer_invoices(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed table and the stray values of all decodable records, redeliveries included."""
    objects = payload_objects(records, ["partition", "offset"])
    types = found_types(objects)
    return typed_invoices(objects, types), stray_values(objects, types)
