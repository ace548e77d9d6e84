"""Schemas of invoices, line items, topic records and text lines, and the flatten layouts."""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("AddressLine", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("PinCode", T.StringType()),
        T.StructField("ContactNumber", T.StringType()),
    ]
)

LINE_ITEM = T.StructType(
    [
        T.StructField("ItemCode", T.StringType()),
        T.StructField("ItemDescription", T.StringType()),
        T.StructField("ItemPrice", T.DoubleType()),
        T.StructField("ItemQty", T.IntegerType()),
        T.StructField("TotalValue", T.DoubleType()),
    ]
)

# The declared invoice: every field nullable; unknown JSON fields are ignored.
INVOICE = T.StructType(
    [
        T.StructField("InvoiceNumber", T.StringType()),
        T.StructField("CreatedTime", T.LongType()),
        T.StructField("StoreID", T.StringType()),
        T.StructField("PosID", T.StringType()),
        T.StructField("CashierID", T.StringType()),
        T.StructField("CustomerType", T.StringType()),
        T.StructField("CustomerCardNo", T.StringType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("NumberOfItems", T.IntegerType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("CGST", T.DoubleType()),
        T.StructField("SGST", T.DoubleType()),
        T.StructField("CESS", T.DoubleType()),
        T.StructField("DeliveryType", T.StringType()),
        T.StructField("DeliveryAddress", ADDRESS),
        T.StructField("InvoiceLineItems", T.ArrayType(LINE_ITEM)),
    ]
)

HEADER_FIELDS = [f.name for f in INVOICE.fields if f.name not in ("DeliveryAddress", "InvoiceLineItems")]
ADDRESS_FIELDS = ["City", "State", "PinCode"]
ITEM_FIELDS = [f.name for f in LINE_ITEM.fields]

# Kafka's record columns; topic tables and topic folders carry exactly these.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TEXT_LINE = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
    ]
)

REWARD_VALUE = T.StructType(
    [
        T.StructField("TotalPurchase", T.DoubleType()),
        T.StructField("AggregatedRewards", T.LongType()),
    ]
)

# Flatten layouts: the header columns that lead each line-item layout. All of
# them end with the address fields and then the item fields.
FILE_LEADING = ["InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod", "DeliveryType"]
RECORD_LEADING = ["InvoiceNumber", "CreatedTime", "PosID", "CustomerType", "PaymentMethod", "DeliveryType"]
AVRO_LEADING = ["InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "CustomerCardNo", "DeliveryType"]

LAYOUTS = {
    "files": FILE_LEADING + ADDRESS_FIELDS + ITEM_FIELDS,
    "records": RECORD_LEADING + ADDRESS_FIELDS + ITEM_FIELDS,
    "avro": AVRO_LEADING + ADDRESS_FIELDS + ITEM_FIELDS,
}


def invoice_schema(fields: list[str] | None = None) -> T.StructType:
    """The declared invoice schema, optionally narrowed to ``fields`` so the JSON parser converts less."""
    if fields is None:
        return INVOICE
    wanted = set(fields)
    return T.StructType([f for f in INVOICE.fields if f.name in wanted])


def line_item_avro_schema() -> str:
    """The hand-kept Avro schema of a published line item, as JSON text."""
    return resources.files("tillflow.resources").joinpath("invoice_item.avsc").read_text()


def line_item_record_type() -> T.StructType:
    """Spark type of the 15-field line item, derived from the Avro schema file."""
    names = {"string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType()}
    fields = []
    for field in json.loads(line_item_avro_schema())["fields"]:
        branch = [t for t in field["type"] if t != "null"][0]
        fields.append(T.StructField(field["name"], names[branch]))
    return T.StructType(fields)
