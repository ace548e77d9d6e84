"""Invoice records from the invoices topic: decode, classify, deduplicate and validate.

Input everywhere is a DataFrame with Kafka's record columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``), batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_codec import bad_payload_reason, decode_json, encode_json, payload_text
from tillflow.functions.times import utc_day
from tillflow.functions.records import decode_once
from tillflow.operators.dedup import first_per_key
from tillflow.operators.flatten import item_count
from tillflow.schemas import ADDRESS_FIELDS, HEADER_FIELDS, INVOICE, invoice_schema

COORDINATES = ["partition", "offset", "arrival"]


def decode_records(records: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Records with their JSON payload decoded: ``keep`` columns (coordinates by default), then invoice fields.

    ``arrival`` is the record timestamp. ``fields`` narrows the declared
    schema to what the caller needs, so the parser converts only those fields;
    the default is all 16 declared fields, with ``DeliveryAddress`` a struct
    and ``InvoiceLineItems`` an array of structs. Undecodable payloads leave
    every field null.
    """
    schema = invoice_schema(fields)
    keep = COORDINATES if keep is None else keep
    base = records.withColumn("arrival", F.col("timestamp"))
    parsed = decode_once(base, keep, decode_json(payload_text(F.col("value")), schema), "_inv")
    return parsed.select(*keep, *[F.col("_inv")[f.name].alias(f.name) for f in schema.fields])


def header_view(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Header columns, the address fields and ``item_count`` of decoded invoices."""
    keep = COORDINATES if keep is None else keep
    return decoded.select(
        *keep,
        *HEADER_FIELDS,
        *[F.col("DeliveryAddress")[a].alias(a) for a in ADDRESS_FIELDS],
        item_count("InvoiceLineItems").alias("item_count"),
    )


def decode_invoices(records: DataFrame) -> DataFrame:
    """One row per record: coordinates, the 14 header fields, City, State, PinCode and item_count."""
    fields = HEADER_FIELDS + ["DeliveryAddress", "InvoiceLineItems"]
    return header_view(decode_records(records, fields))


def bad_records(records: DataFrame) -> DataFrame:
    """Records whose payload cannot be decoded at all, with raw text and a reason.

    Reason is 'null' for a null value, 'empty' for a zero-length one and
    'malformed' for anything that is not one well-formed JSON object. A
    payload that parses but has missing, unknown or mistyped fields is not bad.
    """
    return (
        records.withColumn("reason", bad_payload_reason(F.col("value")))
        .filter(F.col("reason").isNotNull())
        .select(
            "partition",
            "offset",
            F.col("timestamp").alias("arrival"),
            payload_text(F.col("value")).alias("raw"),
            "reason",
        )
    )


def good_records(records: DataFrame) -> DataFrame:
    """The complement of ``bad_records``: records whose payload is one JSON object."""
    return records.filter(bad_payload_reason(F.col("value")).isNull())


FIRST_DELIVERY_KEYS = ["InvoiceNumber", "partition", "offset", "arrival"]


def is_first_deliveries(df: DataFrame) -> bool:
    """Whether ``df`` is already a first-deliveries table (decoded, one row per invoice) rather than topic records."""
    return "value" not in df.columns and all(c in df.columns for c in FIRST_DELIVERY_KEYS)


def first_deliveries(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per InvoiceNumber: the delivery that arrived first, with its decoded fields.

    First means smallest timestamp, then partition, then offset. Records
    without an InvoiceNumber (undecodable or missing) are dropped. Columns:
    InvoiceNumber, partition, offset, arrival, then the other ``fields``.

    ``records`` may also be a table this function produced earlier (for
    example landed once below ``spark.checkpoint.dir``); it is then read as
    is, so many reports can share one decode and one deduplication.
    """
    wanted = list(dict.fromkeys(["InvoiceNumber"] + (fields or [f.name for f in INVOICE.fields])))
    if is_first_deliveries(records):
        return records.select(*FIRST_DELIVERY_KEYS, *[f for f in wanted if f != "InvoiceNumber"])
    decoded = decode_records(records, wanted).filter(F.col("InvoiceNumber").isNotNull())
    return first_per_key(decoded, ["InvoiceNumber"], ["arrival", "partition", "offset"])


def deduplicate_invoices(records: DataFrame) -> DataFrame:
    """First arrival per invoice number with the header values of the kept record."""
    out = ["CreatedTime", "StoreID", "CustomerType", "CustomerCardNo", "TotalAmount"]
    kept = first_deliveries(records, out)
    return kept.select("InvoiceNumber", "partition", "offset", "arrival", *out)


def deduplicated_headers(records: DataFrame, fields: list[str]) -> DataFrame:
    """Deduplicated invoices with ``fields`` plus derived ``item_count``, City, State and PinCode when asked for."""
    derived = {"item_count", *ADDRESS_FIELDS}
    base = [f for f in fields if f not in derived]
    if "item_count" in fields:
        base.append("InvoiceLineItems")
    if any(a in fields for a in ADDRESS_FIELDS):
        base.append("DeliveryAddress")
    kept = first_deliveries(records, base)
    cols: list[Column] = [F.col("InvoiceNumber")]
    for f in fields:
        if f == "InvoiceNumber":
            continue
        if f == "item_count":
            cols.append(item_count("InvoiceLineItems").alias("item_count"))
        elif f in ADDRESS_FIELDS:
            cols.append(F.col("DeliveryAddress")[f].alias(f))
        else:
            cols.append(F.col(f))
    return kept.select(*cols)


# Tolerances of the invoice rules: totals to half a paisa, taxes to their rounding.
TOTAL_TOLERANCE = 0.005
GST_TOLERANCE = 0.0051
CESS_TOLERANCE = 0.000051
GST_RATE = 0.025
CESS_RATE = 0.00125
VALID_CUSTOMER_TYPES = ["PRIME", "NONPRIME"]

FLAG_COLUMNS = ["total_mismatch", "count_mismatch", "tax_mismatch", "bad_type", "no_card", "no_address", "no_items"]


def validation_flags(decoded: DataFrame) -> list[Column]:
    """One boolean column per invoice rule, true when the rule is broken."""
    items = F.col("InvoiceLineItems")
    values = F.transform(items, lambda i: i["TotalValue"])
    item_sum = F.coalesce(F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0))), F.lit(0.0))
    bad_value = F.coalesce(F.exists(values, lambda v: v.isNull() | F.isnan(v)), F.lit(False))
    amount = F.col("TotalAmount")
    n_items = F.when(items.isNotNull(), F.size(items)).otherwise(F.lit(0))

    def off(value: Column, rate: float, tolerance: float) -> Column:
        return F.coalesce(F.abs(value - amount * F.lit(rate)) > F.lit(tolerance), F.lit(False))

    total_mismatch = amount.isNull() | bad_value | F.coalesce(F.abs(amount - item_sum) > TOTAL_TOLERANCE, F.lit(False))
    count_mismatch = F.col("NumberOfItems").isNull() | (F.col("NumberOfItems") != n_items)
    tax_mismatch = (
        F.col("CGST").isNull()
        | F.col("SGST").isNull()
        | F.col("CESS").isNull()
        | off(F.col("CGST"), GST_RATE, GST_TOLERANCE)
        | off(F.col("SGST"), GST_RATE, GST_TOLERANCE)
        | off(F.col("CESS"), CESS_RATE, CESS_TOLERANCE)
    )
    bad_type = ~F.coalesce(F.col("CustomerType").isin(VALID_CUSTOMER_TYPES), F.lit(False))
    no_card = F.col("CustomerCardNo").isNull()
    no_address = F.coalesce(F.col("DeliveryType") == "HOME-DELIVERY", F.lit(False)) & F.col("DeliveryAddress").isNull()
    no_items = F.when(items.isNull(), F.lit(True)).otherwise(F.size(items) == 0)
    flags = [total_mismatch, count_mismatch, tax_mismatch, bad_type, no_card, no_address, no_items]
    return [F.coalesce(f, F.lit(True)).alias(name) for f, name in zip(flags, FLAG_COLUMNS)]


def validate_invoices(records: DataFrame) -> DataFrame:
    """Every decodable record with one flag per broken rule and ``valid`` when none is set.

    Records that do not decode at all are left out (see ``bad_records``);
    redeliveries are checked each time.
    """
    decoded = decode_records(good_records(records), keep=["partition", "offset"])
    flagged = decoded.select("partition", "offset", "InvoiceNumber", *validation_flags(decoded))
    return flagged.withColumn("valid", ~F.greatest(*[F.col(c) for c in FLAG_COLUMNS]))


def validated_invoices(records: DataFrame) -> DataFrame:
    """Decodable records with the full invoice, the flags, ``valid`` and the topic ``record`` itself, for routing to outputs."""
    good = good_records(records)
    decoded = decode_records(good.withColumn("record", F.struct(*good.columns)), keep=[*COORDINATES, "record"])
    flagged = decoded.select("*", *validation_flags(decoded))
    return flagged.withColumn("valid", ~F.greatest(*[F.col(c) for c in FLAG_COLUMNS]))


def landed_invoices(records: DataFrame) -> DataFrame:
    """Typed invoices, one row per record, ready to land in a table partitioned by ``day``.

    Coordinates, the 16 declared fields (address as a struct, items as an
    array of structs), ``raw`` = the payload text when the record is bad (see
    ``bad_records``), and ``day`` = UTC date of CreatedTime, null when absent.
    """
    decoded = records.withColumn("arrival", F.col("timestamp")).select(
        *COORDINATES,
        decode_json(payload_text(F.col("value")), INVOICE).alias("_inv"),
        F.when(bad_payload_reason(F.col("value")).isNotNull(), payload_text(F.col("value"))).alias("raw"),
    )
    return decoded.select(
        *COORDINATES,
        *[F.col("_inv")[f.name].alias(f.name) for f in INVOICE.fields],
        "raw",
        utc_day(F.col("_inv")["CreatedTime"]).alias("day"),
    )


def invoice_messages(invoices: DataFrame) -> DataFrame:
    """A typed invoice table as topic records: key = InvoiceNumber, value = the row as JSON.

    Nested address and items are written as objects in schema order, null
    fields are left out at every level, and NaN is written as "NaN", so
    decoding the value with the declared schema gives the row back.
    """
    return invoices.select(
        F.col("InvoiceNumber").alias("key"),
        encode_json(*[F.col(f.name) for f in INVOICE.fields]).alias("value"),
    )


# DuckDB statements stating what the invoice queries return, over tables
# registered as views under their names. Each JSON field is typed by the same
# rules as the decoder: a value of the wrong JSON type reads as null.


def _sql_string(path: str, doc: str = "j") -> str:
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{path}') END"


def _sql_long(path: str, doc: str = "j") -> str:
    return f"CASE WHEN json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract({doc}, '$.{path}') AS BIGINT) END"


def _sql_int(path: str, doc: str = "j") -> str:
    long = _sql_long(path, doc)
    return f"CASE WHEN ({long}) BETWEEN -2147483648 AND 2147483647 THEN CAST({long} AS INTEGER) END"


def _sql_double(path: str, doc: str = "j") -> str:
    return (
        f"CASE WHEN json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract({doc}, '$.{path}') AS DOUBLE) "
        f"WHEN json_type({doc}, '$.{path}') = 'VARCHAR' AND json_extract_string({doc}, '$.{path}') IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN CAST(json_extract_string({doc}, '$.{path}') AS DOUBLE) END"
    )


_SQL_FIELD = {"string": _sql_string, "long": _sql_long, "int": _sql_int, "double": _sql_double}
_SQL_HEADER_TYPES = {
    "InvoiceNumber": "string", "CreatedTime": "long", "StoreID": "string", "PosID": "string", "CashierID": "string",
    "CustomerType": "string", "CustomerCardNo": "string", "TotalAmount": "double", "NumberOfItems": "int",
    "PaymentMethod": "string", "CGST": "double", "SGST": "double", "CESS": "double", "DeliveryType": "string",
}
_SQL_HEADER = ",\n    ".join(f"{_SQL_FIELD[t](name)} AS {name}" for name, t in _SQL_HEADER_TYPES.items())
_SQL_ITEM_TYPES = {"ItemCode": "string", "ItemDescription": "string", "ItemPrice": "double", "ItemQty": "int", "TotalValue": "double"}
SQL_ITEM_FIELDS = ", ".join(f"{_SQL_FIELD[t](name, 'it')} AS {name}" for name, t in _SQL_ITEM_TYPES.items())

# Every invoice record with its payload decoded: coordinates, the payload as
# text when it is one JSON object (j), header fields, address fields,
# item_count and the item list as JSON elements (items).
DECODED_INVOICE_RECORDS_SQL = f"""
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS arrival, value, j,
    {_SQL_HEADER},
    {_sql_string("DeliveryAddress.City")} AS City,
    {_sql_string("DeliveryAddress.State")} AS State,
    {_sql_string("DeliveryAddress.PinCode")} AS PinCode,
    json_type(j, '$.DeliveryAddress') = 'OBJECT' AS has_address,
    CASE WHEN json_type(j, '$.InvoiceLineItems') = 'ARRAY' THEN CAST(json_array_length(j, '$.InvoiceLineItems') AS INTEGER) END AS item_count,
    CASE WHEN json_type(j, '$.InvoiceLineItems') = 'ARRAY' THEN json_extract(j, '$.InvoiceLineItems[*]') END AS items
FROM (
    SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value))
                        AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM invoice_records
)
"""

# First delivery of each invoice number: smallest arrival, then partition, then offset.
FIRST_DELIVERIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY InvoiceNumber ORDER BY arrival, "partition", "offset") AS rn
    FROM ({DECODED_INVOICE_RECORDS_SQL}) WHERE InvoiceNumber IS NOT NULL
) WHERE rn = 1
"""

DECODE_INVOICES_SQL = f"""
SELECT "partition", "offset", arrival, {", ".join(_SQL_HEADER_TYPES)}, City, State, PinCode, item_count
FROM ({DECODED_INVOICE_RECORDS_SQL})
"""

BAD_INVOICE_RECORDS_SQL = """
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS arrival,
    CASE WHEN value IS NOT NULL THEN decode(value) END AS raw,
    CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty' ELSE 'malformed' END AS reason
FROM invoice_records
WHERE value IS NULL OR octet_length(value) = 0 OR NOT json_valid(decode(value))
    OR json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) <> 'OBJECT'
"""

DEDUPLICATE_INVOICES_SQL = f"""
SELECT InvoiceNumber, "partition", "offset", arrival, CreatedTime, StoreID, CustomerType, CustomerCardNo, TotalAmount
FROM ({FIRST_DELIVERIES_SQL})
"""

# The items of decoded invoices as rows with typed fields; {source} is a
# statement with InvoiceNumber, StoreID, CustomerType, CustomerCardNo and items.
ITEMS_OF_SQL = """
SELECT * EXCLUDE (it), {item_fields}
FROM (SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, CustomerCardNo, PaymentMethod, DeliveryType,
             City, State, PinCode, unnest(items) AS it FROM ({{source}}))
""".format(item_fields=SQL_ITEM_FIELDS)

# Non-blank landed lines decoded like topic records.
DECODED_INVOICE_LINES_SQL = f"""
SELECT j,
    {_SQL_HEADER},
    {_sql_string("DeliveryAddress.City")} AS City,
    {_sql_string("DeliveryAddress.State")} AS State,
    {_sql_string("DeliveryAddress.PinCode")} AS PinCode,
    CASE WHEN json_type(j, '$.InvoiceLineItems') = 'ARRAY' THEN CAST(json_array_length(j, '$.InvoiceLineItems') AS INTEGER) END AS item_count,
    CASE WHEN json_type(j, '$.InvoiceLineItems') = 'ARRAY' THEN json_extract(j, '$.InvoiceLineItems[*]') END AS items
FROM (
    SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
    FROM invoice_files WHERE NOT regexp_matches(line, '^\\s*$')
)
"""

_SQL_ITEM_VALUE = (
    "list_transform(items, lambda x: CASE WHEN json_type(x, '$.TotalValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN CAST(json_extract(x, '$.TotalValue') AS DOUBLE) END)"
)

INVOICE_VALIDATION_SQL = f"""
WITH d AS (
    SELECT *, {_SQL_ITEM_VALUE} AS item_values FROM ({DECODED_INVOICE_RECORDS_SQL}) WHERE j IS NOT NULL
), f AS (
    SELECT "partition", "offset", InvoiceNumber,
        TotalAmount IS NULL
            OR coalesce(list_bool_or(list_transform(item_values, lambda v: v IS NULL OR isnan(v))), false)
            OR coalesce(abs(TotalAmount - coalesce(list_sum(list_transform(item_values, lambda v: coalesce(v, 0.0))), 0.0)) > 0.005, false)
            AS total_mismatch,
        NumberOfItems IS NULL OR NumberOfItems <> coalesce(item_count, 0) AS count_mismatch,
        CGST IS NULL OR SGST IS NULL OR CESS IS NULL
            OR coalesce(abs(CGST - TotalAmount * 0.025) > 0.0051, false)
            OR coalesce(abs(SGST - TotalAmount * 0.025) > 0.0051, false)
            OR coalesce(abs(CESS - TotalAmount * 0.00125) > 0.000051, false) AS tax_mismatch,
        NOT coalesce(CustomerType IN ('PRIME', 'NONPRIME'), false) AS bad_type,
        CustomerCardNo IS NULL AS no_card,
        coalesce(DeliveryType = 'HOME-DELIVERY', false) AND NOT coalesce(has_address, false) AS no_address,
        items IS NULL OR len(items) = 0 AS no_items
    FROM d
)
SELECT *, NOT (total_mismatch OR count_mismatch OR tax_mismatch OR bad_type OR no_card OR no_address OR no_items) AS valid FROM f
"""
