"""Flatten invoices into line items: one row per element of the item list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schemas import ADDRESS, ADDRESS_FIELDS, INVOICE, ITEM_FIELDS, LAYOUTS, LINE_ITEM


def item_count(items: Column | str = "InvoiceLineItems") -> Column:
    """Number of elements of an item list; null when the list is absent or null."""
    c = F.col(items) if isinstance(items, str) else items
    return F.when(c.isNotNull(), F.size(c)).cast("int")


def flatten_items(df: DataFrame, layout: str | list[str] = "files", keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``InvoiceLineItems`` with header columns repeated.

    ``df`` holds invoice fields as top-level columns (a typed invoice table or
    decoded records). ``layout`` names one of the preset column lists
    (``files``: 15 columns, ``records``: 14 without StoreID, ``avro``: 15 with
    CustomerCardNo) or gives a list of column names; address fields come from
    ``DeliveryAddress`` and are null when it is absent. A null or empty list
    gives no row; a null element still gives one row, of null item fields.
    ``keep`` names extra input columns to carry in front (such as coordinates).
    Fields missing from ``df`` altogether (as when a schema inferred from
    files never saw them) come out as nulls.

    ``posexplode_outer`` with a not-null position filter keeps the plan to one
    evaluation of the item list, where a plain ``explode`` would make the
    optimizer copy the list's expression into an inferred filter.
    """
    columns = LAYOUTS[layout] if isinstance(layout, str) else list(layout)
    keep = list(keep or [])
    header = [c for c in columns if c not in ADDRESS_FIELDS and c not in ITEM_FIELDS]
    exploded = df.select(
        *keep,
        *[_field(df.schema, None, c, INVOICE) for c in header],
        *[_field(df.schema, "DeliveryAddress", a, ADDRESS) for a in ADDRESS_FIELDS if a in columns],
        F.posexplode_outer("InvoiceLineItems").alias("_item_pos", "_item"),
    )
    out = [F.col(c) for c in keep]
    for c in columns:
        out.append(_field(exploded.schema, "_item", c, LINE_ITEM) if c in ITEM_FIELDS else F.col(c))
    return exploded.filter(F.col("_item_pos").isNotNull()).select(*out)


def _field(schema: T.StructType, parent: str | None, name: str, declared: T.StructType) -> Column:
    """``parent.name`` (or top-level ``name``), or a typed null when the input lacks it."""
    if parent is None:
        if name in schema.fieldNames():
            return F.col(name)
    elif parent in schema.fieldNames():
        kind = schema[parent].dataType
        if isinstance(kind, T.ArrayType):
            kind = kind.elementType
        if isinstance(kind, T.StructType) and name in kind.fieldNames():
            return F.col(parent)[name].alias(name)
    return F.lit(None).cast(declared[name].dataType).alias(name)
