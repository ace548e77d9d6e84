"""Loyalty: notifications per invoice and running reward totals per PRIME card."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.json_codec import encode_json
from tillflow.functions.loyalty import LOYALTY_RATE, earned_points, reward_totals
from tillflow.functions.records import keyed
from tillflow.operators.flatten import flatten_items
from tillflow.plans.invoices import (
    DECODED_INVOICE_RECORDS_SQL,
    FIRST_DELIVERIES_SQL,
    ITEMS_OF_SQL,
    SQL_ITEM_FIELDS,
    decode_records,
    first_deliveries,
)
from tillflow.plans.line_items import decode_item_records
from tillflow.schemas import LAYOUTS

PRIME = "PRIME"


def rewards_per_card(items: DataFrame, rate: float = LOYALTY_RATE, count_lines: bool = False) -> DataFrame:
    """Running purchase and reward totals per card over PRIME line items.

    Only rows whose CustomerType is exactly 'PRIME' count; null cards form one
    group. TotalPurchase sums TotalValue (NaN propagates); AggregatedRewards
    sums each line's points truncated to 32 bits, NaN or out-of-range lines
    granting nothing. ``count_lines`` adds how many ``lines`` a card has. Works
    on a stream as an all-time stateful aggregation.
    """
    prime = items.filter(F.col("CustomerType") == PRIME)
    lines = [F.count(F.lit(1)).alias("lines")] if count_lines else []
    return prime.groupBy("CustomerCardNo").agg(*lines, *reward_totals(F.col("TotalValue"), rate))


def reward_messages(totals: DataFrame) -> DataFrame:
    """Reward totals as topic records: key = card, value = JSON {TotalPurchase, AggregatedRewards}."""
    return keyed(totals, "CustomerCardNo", encode_json(F.col("TotalPurchase"), F.col("AggregatedRewards")))


def reward_changelog(changes: DataFrame) -> DataFrame:
    """Per-batch reward changes as published: batch id, card, totals and the JSON value sent for the card."""
    value = encode_json(F.col("TotalPurchase"), F.col("AggregatedRewards")).alias("value")
    return changes.select("batch_id", "CustomerCardNo", "TotalPurchase", "AggregatedRewards", value)


def customer_rewards(spark: SparkSession, item_records: DataFrame) -> DataFrame:
    """Reward totals per PRIME card from Avro line-item records; undecodable records are skipped."""
    items = decode_item_records(spark, item_records).filter(F.col("decoded"))
    return rewards_per_card(items)


def invoice_line_items(records: DataFrame, layout: str | list[str] = "avro") -> DataFrame:
    """Invoice records decoded and flattened to line items, every delivery included."""
    return flatten_items(decode_records(records, keep=[]), layout)


def customer_rewards_from_invoices(records: DataFrame) -> DataFrame:
    """Reward totals per PRIME card straight from invoice records: decode, flatten, filter, aggregate."""
    items = flatten_items(
        decode_records(records, ["CustomerType", "CustomerCardNo", "InvoiceLineItems"], keep=[]),
        ["CustomerType", "CustomerCardNo", "TotalValue"],
    )
    return rewards_per_card(items)


def customer_rewards_deduplicated(records: DataFrame) -> DataFrame:
    """Reward totals per PRIME card with each invoice counted once, however often it was delivered."""
    kept = first_deliveries(records, ["CustomerType", "CustomerCardNo", "InvoiceLineItems"])
    return rewards_per_card(flatten_items(kept, ["CustomerType", "CustomerCardNo", "TotalValue"]))


def notification_value(with_invoice_number: bool = False, rate: float = LOYALTY_RATE):
    """JSON payload of a loyalty notification; null fields are left out."""
    fields = [F.col("CustomerCardNo"), F.col("TotalAmount"), earned_points(F.col("TotalAmount"), rate).alias("EarnedLoyaltyPoints")]
    if with_invoice_number:
        fields.insert(0, F.col("InvoiceNumber"))
    return encode_json(*fields)


def loyalty_notifications(decoded: DataFrame, with_invoice_number: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One notification per decoded invoice record: key = InvoiceNumber, value = card, total and points.

    Customer type does not matter. An undecodable record gives a null key and
    the value ``{}``. ``keep`` carries extra columns (such as coordinates) in
    front of key and value.
    """
    return decoded.select(
        *(keep or []),
        F.col("InvoiceNumber").alias("key"),
        notification_value(with_invoice_number).alias("value"),
    )


def notifications_from_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Notifications straight from invoice records, every delivery included."""
    fields = ["InvoiceNumber", "CustomerCardNo", "TotalAmount"]
    return loyalty_notifications(decode_records(records, fields, keep=keep or []), keep=keep)


def notifications_once(records: DataFrame) -> DataFrame:
    """One notification per InvoiceNumber, from its first delivery; records without one send nothing."""
    kept = first_deliveries(records, ["CustomerCardNo", "TotalAmount"])
    return loyalty_notifications(kept)


def digest_columns(digests: DataFrame, span: timedelta) -> DataFrame:
    """Digests of a card's purchases as CustomerCardNo, opened_at, due_at, invoices, TotalAmount and points, untruncated."""
    due = F.timestamp_micros(F.unix_micros("opened") + span // timedelta(microseconds=1))
    total = F.col("total")
    return digests.select(
        "CustomerCardNo",
        F.col("opened").alias("opened_at"),
        due.alias("due_at"),
        F.col("events").alias("invoices"),
        total.alias("TotalAmount"),
        earned_points(total).alias("EarnedLoyaltyPoints"),
    )


def digest_messages(digests: DataFrame, span: timedelta) -> DataFrame:
    """Digests as topic records: key = card, value = JSON with times in epoch microseconds."""
    named = digest_columns(digests, span).withColumns({c: F.unix_micros(c) for c in ("opened_at", "due_at")})
    return keyed(named, "CustomerCardNo", encode_json(*[F.col(c) for c in named.columns]))


def decode_digests(records: DataFrame) -> DataFrame:
    """The digests behind ``digest_messages``."""
    schema = "CustomerCardNo string, opened_at long, due_at long, invoices long, TotalAmount double, EarnedLoyaltyPoints double"
    read = records.select(F.from_json(F.col("value").cast("string"), schema).alias("digest")).select("digest.*")
    return read.withColumns({c: F.timestamp_micros(c) for c in ("opened_at", "due_at")})


def fan_out_outputs(decoded: DataFrame) -> dict[str, DataFrame]:
    """The two outputs fed by one decoded invoice stream.

    'notifications': key InvoiceNumber, four-field JSON value (InvoiceNumber
    included). 'line_items': null key, the 15-column file layout as JSON.
    """
    notes = loyalty_notifications(decoded, with_invoice_number=True)
    items = flatten_items(decoded, "files")
    lines = keyed(items, None, encode_json(*[F.col(c) for c in LAYOUTS["files"]]))
    return {"notifications": notes, "line_items": lines}


# DuckDB statement stating the reward totals straight from invoice records (see plans.invoices).

CUSTOMER_REWARDS_FROM_INVOICES_SQL = f"""
WITH lines AS (
    SELECT CustomerType, CustomerCardNo, it FROM (
        SELECT CustomerType, CustomerCardNo, unnest(items) AS it FROM ({DECODED_INVOICE_RECORDS_SQL})
    )
), typed AS (SELECT CustomerType, CustomerCardNo, {SQL_ITEM_FIELDS} FROM lines)
SELECT CustomerCardNo, sum(TotalValue) AS TotalPurchase,
    CAST(sum(CASE WHEN NOT isnan(TotalValue * 0.2) AND TotalValue * 0.2 > -2147483649 AND TotalValue * 0.2 < 2147483648
                  THEN CAST(trunc(TotalValue * 0.2) AS INTEGER) END) AS BIGINT) AS AggregatedRewards
FROM typed WHERE CustomerType = 'PRIME' GROUP BY CustomerCardNo
"""

# Reward totals per PRIME card over any statement of typed line items (see plans.invoices).
REWARD_TOTALS_OF_SQL = """
SELECT CustomerCardNo, sum(TotalValue) AS TotalPurchase,
    CAST(sum(CASE WHEN NOT isnan(TotalValue * 0.2) AND TotalValue * 0.2 > -2147483649 AND TotalValue * 0.2 < 2147483648
                  THEN CAST(trunc(TotalValue * 0.2) AS INTEGER) END) AS BIGINT) AS AggregatedRewards
FROM ({items}) WHERE CustomerType = 'PRIME' GROUP BY CustomerCardNo
"""

CUSTOMER_REWARDS_DEDUPLICATED_SQL = REWARD_TOTALS_OF_SQL.format(items=ITEMS_OF_SQL.format(source=FIRST_DELIVERIES_SQL))

FLATTEN_INVOICE_RECORDS_SQL = f"""
SELECT InvoiceNumber, CreatedTime, PosID, CustomerType, PaymentMethod, DeliveryType, City, State, PinCode,
    ItemCode, ItemDescription, ItemPrice, ItemQty, TotalValue
FROM ({ITEMS_OF_SQL.format(source=DECODED_INVOICE_RECORDS_SQL)})
"""
