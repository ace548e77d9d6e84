"""The customer-rewards changelog topic: decode it, audit it, and rebuild current totals from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_codec import decode_json, payload_text
from tillflow.functions.records import decode_once
from tillflow.operators.asof import latest_before
from tillflow.operators.sequence import with_previous
from tillflow.plans.invoices import FIRST_DELIVERIES_SQL, first_deliveries
from tillflow.schemas import REWARD_VALUE

# The changelog carries at most one update per card per micro-batch, so an hour
# bounds the rows one card can put in one ordering task.
HOUR_US = 3_600_000_000
# How soon after an invoice its card's new reward total is due.
CONFIRMATION_SECONDS = 300


def decode_reward_records(reward_records: DataFrame) -> DataFrame:
    """One row per changelog record: coordinates, update time, card and the two totals."""
    parsed = decode_once(
        reward_records,
        ["partition", "offset", F.col("timestamp").alias("updated_at"), payload_text(F.col("key")).alias("CustomerCardNo")],
        decode_json(payload_text(F.col("value")), REWARD_VALUE),
        "_v",
    )
    return parsed.select(
        "partition", "offset", "updated_at", "CustomerCardNo", F.col("_v")["TotalPurchase"].alias("TotalPurchase"),
        F.col("_v")["AggregatedRewards"].alias("AggregatedRewards"),
    )


def latest_rewards(reward_records: DataFrame) -> DataFrame:
    """Current totals per card: the newest record (latest timestamp, then higher offset, then partition).

    Newest, not largest, since refunds can lower a total. ``updates`` counts
    the card's records, replayed copies included.
    """
    rows = decode_reward_records(reward_records)
    newest = F.max(F.struct("updated_at", "offset", "partition", "TotalPurchase", "AggregatedRewards"))
    per_card = rows.groupBy("CustomerCardNo").agg(newest.alias("_n"), F.count(F.lit(1)).alias("updates"))
    return per_card.select(
        "CustomerCardNo",
        F.col("_n")["TotalPurchase"].alias("TotalPurchase"),
        F.col("_n")["AggregatedRewards"].alias("AggregatedRewards"),
        F.col("_n")["updated_at"].alias("updated_at"),
        "updates",
    )


def balance_at_purchase(invoice_records: DataFrame, reward_records: DataFrame) -> DataFrame:
    """Every invoice with the reward totals that its card had when the invoice first arrived.

    The newest update counts, not the largest. Invoices without a card, and
    those before the card's first update, have none.
    """
    invoices = first_deliveries(invoice_records, ["CustomerCardNo"]).select("InvoiceNumber", "CustomerCardNo", "arrival")
    found = latest_before(invoices, decode_reward_records(reward_records), "CustomerCardNo", "arrival", ["updated_at", "offset", "partition"])
    return found.select(*invoices.columns, "latest.TotalPurchase", "latest.AggregatedRewards", "latest.updated_at")


def reward_updates(reward_records: DataFrame) -> DataFrame:
    """Card and time of every published reward total."""
    return reward_records.select(payload_text(F.col("key")).alias("reward_card"), F.col("timestamp").alias("reward_time"))


def confirm_rewards(invoices: DataFrame, updates: DataFrame, seconds: int = CONFIRMATION_SECONDS) -> DataFrame:
    """Every PRIME invoice with the first reward update of its card within ``seconds`` after its arrival.

    ``invoices`` has one row for each invoice, ``updates`` comes from
    ``reward_updates``. Both may be tables, or streams with watermarks on
    ``arrival`` and ``reward_time``. A card's rows meet within slots of time:
    an invoice waits in its own, and an update goes there and to the slot
    before, so a card with many rows spreads over many tasks.
    """
    slot = lambda time: F.floor(F.unix_micros(time) / (seconds * 1_000_000))
    prime = invoices.where("CustomerType = 'PRIME' and CustomerCardNo is not null").withColumn("slot", slot("arrival"))
    offered = updates.withColumn("reward_slot", F.explode(F.array(slot("reward_time"), slot("reward_time") - 1)))
    near = F.expr(f"reward_card = CustomerCardNo and reward_slot = slot and reward_time >= arrival and reward_time <= arrival + interval {seconds} seconds")
    found = prime.join(offered, near, "left").groupBy("InvoiceNumber", "CustomerCardNo", "arrival").agg(F.min("reward_time").alias("reward_time"))
    return found.withColumn("status", F.when(F.col("reward_time").isNull(), "missing").otherwise("confirmed"))


def reward_confirmations(invoice_records: DataFrame, reward_records: DataFrame) -> DataFrame:
    """``confirm_rewards`` for the first delivery of every invoice in a topic."""
    invoices = first_deliveries(invoice_records, ["CustomerType", "CustomerCardNo"]).drop("partition", "offset")
    return confirm_rewards(invoices, reward_updates(reward_records))


def changelog_audit(reward_records: DataFrame) -> DataFrame:
    """Per card: updates, replayed copies, decreases of TotalPurchase, first and last update time.

    Records are ordered per card by timestamp, then offset, then partition; a
    replay repeats the previous record's value bytes. Cards are split into
    hourly buckets for the ordering (see ``with_previous``), so a card with a
    large share of the changelog does not land in one task. A card's first
    record is neither a replay nor a decrease.
    """
    rows = reward_records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("updated_at"),
        payload_text(F.col("key")).alias("CustomerCardNo"),
        F.col("value").alias("raw_value"),
        decode_json(payload_text(F.col("value")), REWARD_VALUE)["TotalPurchase"].alias("TotalPurchase"),
    )
    ordered = with_previous(
        rows,
        "CustomerCardNo",
        ["updated_at", "offset", "partition"],
        F.floor(F.unix_micros(F.col("updated_at")) / F.lit(HOUR_US)),
        ["offset", "raw_value", "TotalPurchase"],
    )
    has_previous = F.col("prev_offset").isNotNull()
    replay = has_previous & F.col("raw_value").eqNullSafe(F.col("prev_raw_value"))
    decrease = F.coalesce(F.col("TotalPurchase") < F.col("prev_TotalPurchase"), F.lit(False))
    return ordered.groupBy("CustomerCardNo").agg(
        F.count(F.lit(1)).alias("updates"),
        F.sum(replay.cast("int")).cast("bigint").alias("replays"),
        F.sum(decrease.cast("int")).cast("bigint").alias("decreases"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
    )


# DuckDB statements stating what the changelog queries return.
DECODE_REWARD_RECORDS_SQL = """
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS updated_at,
    CASE WHEN key IS NOT NULL THEN decode(key) END AS CustomerCardNo,
    CASE WHEN json_type(j, '$.TotalPurchase') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.TotalPurchase') AS DOUBLE) END AS TotalPurchase,
    CASE WHEN json_type(j, '$.AggregatedRewards') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.AggregatedRewards') AS BIGINT) END AS AggregatedRewards
FROM (
    SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value))
                        AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
    FROM reward_records
)
"""

LATEST_REWARDS_SQL = f"""
SELECT CustomerCardNo,
    arg_max(TotalPurchase, (updated_at, "offset", "partition")) AS TotalPurchase,
    arg_max(AggregatedRewards, (updated_at, "offset", "partition")) AS AggregatedRewards,
    max(updated_at) AS updated_at, count(*) AS updates
FROM ({DECODE_REWARD_RECORDS_SQL}) GROUP BY CustomerCardNo
"""

CHANGELOG_AUDIT_SQL = f"""
WITH ordered AS (
    SELECT d.CustomerCardNo, d.updated_at, d.TotalPurchase, r.value,
        lag(r.value) OVER w AS prev_value, lag(d.TotalPurchase) OVER w AS prev_purchase,
        row_number() OVER w AS rn
    FROM ({DECODE_REWARD_RECORDS_SQL}) d JOIN reward_records r USING ("partition", "offset")
    WINDOW w AS (PARTITION BY d.CustomerCardNo ORDER BY d.updated_at, d."offset", d."partition")
)
SELECT CustomerCardNo, count(*) AS updates,
    count(*) FILTER (WHERE rn > 1 AND value IS NOT DISTINCT FROM prev_value) AS replays,
    count(*) FILTER (WHERE TotalPurchase < prev_purchase) AS decreases,
    min(updated_at) AS first_update, max(updated_at) AS last_update
FROM ordered GROUP BY CustomerCardNo
"""

# The balance of every invoice's card, from linked invoices (with their JSON) and linked rewards.
BALANCE_AT_PURCHASE_SQL = f"""
WITH bought AS (
    SELECT InvoiceNumber, CustomerCardNo, arrival FROM ({FIRST_DELIVERIES_SQL.replace("FROM invoice_records", "FROM linked_invoice_records")})
), updates AS (
    SELECT decode(key) AS card, "timestamp" AT TIME ZONE 'UTC' AS updated_at, "offset", "partition", decode(value) AS j FROM linked_reward_records
)
SELECT InvoiceNumber, CustomerCardNo, arrival, CAST(json_extract(j, '$.TotalPurchase') AS DOUBLE) AS TotalPurchase,
    CAST(json_extract(j, '$.AggregatedRewards') AS BIGINT) AS AggregatedRewards, updated_at
FROM bought LEFT JOIN updates ON card = CustomerCardNo AND updated_at <= arrival
QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY updated_at DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
"""

# Every PRIME invoice and its card's first reward update within five minutes, from the linked topics.
REWARD_CONFIRMATIONS_SQL = f"""
WITH bought AS (
    SELECT InvoiceNumber, CustomerCardNo, arrival FROM ({FIRST_DELIVERIES_SQL.replace("FROM invoice_records", "FROM linked_invoice_records")})
    WHERE CustomerType = 'PRIME' AND CustomerCardNo IS NOT NULL
), updates AS (SELECT decode(key) AS card, "timestamp" AT TIME ZONE 'UTC' AS published FROM linked_reward_records WHERE key IS NOT NULL)
SELECT InvoiceNumber, CustomerCardNo, arrival, min(published) AS reward_time, CASE WHEN min(published) IS NULL THEN 'missing' ELSE 'confirmed' END AS status
FROM bought LEFT JOIN updates ON card = CustomerCardNo AND published BETWEEN arrival AND arrival + INTERVAL 5 MINUTES
GROUP BY ALL
"""
