"""Health of the invoices topic: raw view, redeliveries, and lag and gaps per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_codec import bad_payload_reason
from tillflow.functions.times import utc_day
from tillflow.functions.records import as_text
from tillflow.plans.invoices import DECODED_INVOICE_RECORDS_SQL, decode_records

LATE_MS = 3_600_000


def topic_as_text(records: DataFrame) -> DataFrame:
    """Every record with key and value as UTF-8 text and coordinates unchanged."""
    return as_text(records)


def duplicate_delivery_report(records: DataFrame) -> DataFrame:
    """Invoices delivered more than once: deliveries, first and last arrival, partitions, distinct payloads."""
    hashed = records.withColumn("payload", F.sha2("value", 256))
    decoded = decode_records(hashed, ["InvoiceNumber"], keep=["partition", "arrival", "payload"])
    per_invoice = decoded.filter(F.col("InvoiceNumber").isNotNull()).groupBy("InvoiceNumber").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
        F.countDistinct("partition").alias("partitions"),
        F.countDistinct("payload").alias("distinct_payloads"),
    )
    return per_invoice.filter(F.col("deliveries") >= 2)


def ingest_lag_by_partition(records: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Per partition: records, offset range and gaps, undecodable records, late records and the largest lag."""
    decoded = decode_records(records, ["CreatedTime"], keep=["partition", "offset", "timestamp", "value"])
    lag = F.unix_millis(F.col("timestamp")) - F.col("CreatedTime")
    per_partition = decoded.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.when(bad_payload_reason(F.col("value")).isNotNull(), F.lit(1))).alias("undecodable"),
        F.count(F.when(lag > F.lit(late_ms), F.lit(1))).alias("late"),
        F.max(lag).alias("max_lag_ms"),
    )
    return per_partition.select(
        "partition",
        "records",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        "undecodable",
        "late",
        "max_lag_ms",
    )


# DuckDB statements stating what the topic reports return (see plans.invoices).
TOPIC_AS_TEXT_SQL = """
SELECT CASE WHEN key IS NOT NULL THEN decode(key) END AS key, CASE WHEN value IS NOT NULL THEN decode(value) END AS value,
    topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM invoice_records
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT InvoiceNumber, count(*) AS deliveries, min(arrival) AS first_arrival, max(arrival) AS last_arrival,
    count(DISTINCT "partition") AS partitions, count(DISTINCT value) AS distinct_payloads
FROM ({DECODED_INVOICE_RECORDS_SQL}) WHERE InvoiceNumber IS NOT NULL
GROUP BY InvoiceNumber HAVING count(*) >= 2
"""

INGEST_LAG_BY_PARTITION_SQL = f"""
SELECT "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
    max("offset") - min("offset") + 1 - count(*) AS gaps,
    count(*) FILTER (WHERE j IS NULL) AS undecodable,
    count(*) FILTER (WHERE epoch_ms(arrival) - CreatedTime > 3600000) AS late,
    max(epoch_ms(arrival) - CreatedTime) AS max_lag_ms
FROM ({DECODED_INVOICE_RECORDS_SQL}) GROUP BY "partition"
"""


def store_late_arrivals(records: DataFrame, late_ms: int = LATE_MS, accuracy: int = 10_000) -> DataFrame:
    """Per store and UTC day of creation: records, late records, their share, and lag percentiles.

    Lag is arrival time minus CreatedTime in milliseconds; a record is late
    when its lag exceeds ``late_ms``. The percentiles size the watermark delay
    a windowed job needs to keep most records. Records without a CreatedTime
    are left out.
    """
    decoded = decode_records(records, ["StoreID", "CreatedTime"], keep=["timestamp"]).filter(F.col("CreatedTime").isNotNull())
    lagged = decoded.select(
        "StoreID",
        utc_day(F.col("CreatedTime")).alias("day"),
        (F.unix_millis(F.col("timestamp")) - F.col("CreatedTime")).alias("lag_ms"),
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.9], accuracy)
    out = lagged.groupBy("StoreID", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag_ms") > F.lit(late_ms), F.lit(1))).alias("late_records"),
        q.alias("_q"),
        F.max("lag_ms").alias("max_lag_ms"),
    )
    return out.select(
        "StoreID",
        "day",
        "records",
        "late_records",
        (F.col("late_records") / F.col("records")).alias("late_share"),
        F.col("_q")[0].alias("p50_lag_ms"),
        F.col("_q")[1].alias("p90_lag_ms"),
        "max_lag_ms",
    )

# Exact discrete quantiles of lag; the report's sketch matches them while a
# store-day has fewer records than its accuracy (10,000).
STORE_LATE_ARRIVALS_SQL = f"""
SELECT StoreID, CAST(make_timestamp(CreatedTime * 1000) AS DATE) AS day, count(*) AS records,
    count(*) FILTER (WHERE epoch_ms(arrival) - CreatedTime > 3600000) AS late_records,
    count(*) FILTER (WHERE epoch_ms(arrival) - CreatedTime > 3600000) / count(*) AS late_share,
    quantile_disc(epoch_ms(arrival) - CreatedTime, 0.5) AS p50_lag_ms,
    quantile_disc(epoch_ms(arrival) - CreatedTime, 0.9) AS p90_lag_ms,
    max(epoch_ms(arrival) - CreatedTime) AS max_lag_ms
FROM ({DECODED_INVOICE_RECORDS_SQL}) WHERE CreatedTime IS NOT NULL
GROUP BY StoreID, 2
"""
