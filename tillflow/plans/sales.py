"""Sales reports over the invoices topic.

Most reports count each invoice once: they start from ``first_deliveries``,
one row per InvoiceNumber. The stream-wide folds (``sales_totals``,
``store_sales``, windows) count every record, as a running stream job would.
All groupings rely on Spark's partial aggregation, so a store or card holding
a large share of the invoices sends only one partial row per input partition
through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.loyalty import earned_points, line_points
from tillflow.functions.sketches import distinct_estimate
from tillflow.functions.sums import exact_sum
from tillflow.functions.times import DAY_MS, utc_day, utc_time
from tillflow.operators.flatten import flatten_items, item_count
from tillflow.operators.folds import count_by_value, reduce, reduce_by_key
from tillflow.operators.joins import TimeBound, join_streams
from tillflow.operators.spells import spells
from tillflow.operators.windows import window_agg, windows_from_panes
from tillflow.plans.changelog import DECODE_REWARD_RECORDS_SQL
from tillflow.plans.invoices import (
    DECODED_INVOICE_RECORDS_SQL,
    FIRST_DELIVERIES_SQL,
    ITEMS_OF_SQL,
    decode_records,
    deduplicated_headers,
    first_deliveries,
)

HOUR_MS = 3_600_000


def utc_hour(ms: Column) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def iso_weekday(day: Column) -> Column:
    """ISO day of week of a date: 1 Monday to 7 Sunday."""
    return (F.weekday(day) + 1).cast("int")


def _ts(ms: str) -> Column:
    return utc_time(F.col(ms))


def daily_store_sales(records: DataFrame) -> DataFrame:
    """Per UTC day and store: invoices, amount, items, distinct customers and average basket."""
    inv = deduplicated_headers(records, ["CreatedTime", "StoreID", "TotalAmount", "CustomerCardNo", "item_count"])
    inv = inv.filter(F.col("CreatedTime").isNotNull()).withColumn("day", utc_day(F.col("CreatedTime")))
    return reduce_by_key(
        inv,
        ["day", "StoreID"],
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("amount"),
        F.sum("item_count").cast("bigint").alias("items"),
        F.countDistinct("CustomerCardNo").alias("customers"),
        F.avg("TotalAmount").alias("avg_basket"),
    )


def daily_sales_corrections(records: DataFrame) -> DataFrame:
    """Every report of a store's day: the first when its first invoices are in, then one for each later date that brought more.

    Invoices count on the UTC date on which they first arrived; ``version``
    numbers a day's reports, and ``invoices`` and ``amount`` cover all that
    had arrived by the end of ``reported_on``. Later arrivals add versions and
    change none.
    """
    inv = first_deliveries(records, ["CreatedTime", "StoreID", "TotalAmount"]).filter(F.col("CreatedTime").isNotNull())
    arrived = F.floor(F.unix_micros("arrival") / 1000).cast("long")
    parts = inv.groupBy("StoreID", utc_day(F.col("CreatedTime")).alias("day"), utc_day(arrived).alias("reported_on")).agg(
        F.count(F.lit(1)).alias("new_invoices"), exact_sum("TotalAmount").alias("new_amount")
    )
    so_far = Window.partitionBy("StoreID", "day").orderBy("reported_on")
    return parts.select(
        "StoreID",
        "day",
        "reported_on",
        F.row_number().over(so_far).alias("version"),
        "new_invoices",
        F.sum("new_invoices").over(so_far).alias("invoices"),
        F.sum("new_amount").over(so_far).alias("amount"),
    )


def cashier_daily_sales(records: DataFrame) -> DataFrame:
    """Per UTC day, store and cashier: invoices, amount, first and last sale."""
    inv = deduplicated_headers(records, ["CreatedTime", "StoreID", "CashierID", "TotalAmount"])
    inv = inv.filter(F.col("CreatedTime").isNotNull()).withColumn("day", utc_day(F.col("CreatedTime")))
    return reduce_by_key(
        inv,
        ["day", "StoreID", "CashierID"],
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("amount"),
        utc_time(F.min("CreatedTime")).alias("first_sale"),
        utc_time(F.max("CreatedTime")).alias("last_sale"),
    )


def city_delivery_sales(records: DataFrame) -> DataFrame:
    """Home deliveries per state and city: deliveries, amount, distinct pin codes and customers."""
    inv = deduplicated_headers(
        records, ["DeliveryType", "State", "City", "PinCode", "TotalAmount", "CustomerCardNo"]
    ).filter(F.col("DeliveryType") == "HOME-DELIVERY")
    return reduce_by_key(
        inv,
        ["State", "City"],
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("TotalAmount").alias("amount"),
        F.countDistinct("PinCode").alias("pin_codes"),
        F.countDistinct("CustomerCardNo").alias("customers"),
    )


def payment_mix_by_store(records: DataFrame) -> DataFrame:
    """Per store and payment method: invoices, amount and the method's share of the store's invoices."""
    inv = deduplicated_headers(records, ["StoreID", "PaymentMethod", "TotalAmount"])
    mix = reduce_by_key(
        inv, ["StoreID", "PaymentMethod"], F.count(F.lit(1)).alias("invoices"), F.sum("TotalAmount").alias("amount")
    )
    per_store = Window.partitionBy("StoreID")
    return mix.withColumn("share", F.col("invoices") / F.sum("invoices").over(per_store))


def hourly_sales_profile(records: DataFrame) -> DataFrame:
    """Per ISO weekday and UTC hour: invoices, amount and average item count."""
    inv = deduplicated_headers(records, ["CreatedTime", "TotalAmount", "item_count"]).filter(
        F.col("CreatedTime").isNotNull()
    )
    inv = inv.select(
        iso_weekday(utc_day(F.col("CreatedTime"))).alias("weekday"),
        utc_hour(F.col("CreatedTime")).alias("hour"),
        "TotalAmount",
        "item_count",
    )
    return reduce_by_key(
        inv,
        ["weekday", "hour"],
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("amount"),
        F.avg("item_count").alias("avg_items"),
    )


def pos_terminal_activity(records: DataFrame) -> DataFrame:
    """Per store and terminal: invoices, amount, first and last sale, active days and cashiers."""
    inv = deduplicated_headers(records, ["StoreID", "PosID", "CashierID", "CreatedTime", "TotalAmount"])
    return reduce_by_key(
        inv,
        ["StoreID", "PosID"],
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("amount"),
        utc_time(F.min("CreatedTime")).alias("first_sale"),
        utc_time(F.max("CreatedTime")).alias("last_sale"),
        F.countDistinct(utc_day(F.col("CreatedTime"))).alias("active_days"),
        F.countDistinct("CashierID").alias("cashiers"),
    )


def customer_class(customer_type: Column) -> Column:
    """'PRIME' or 'NONPRIME' for exactly those values, 'OTHER' for anything else including null."""
    return (
        F.when(customer_type == "PRIME", F.lit("PRIME"))
        .when(customer_type == "NONPRIME", F.lit("NONPRIME"))
        .otherwise(F.lit("OTHER"))
    )


def prime_nonprime_daily(records: DataFrame) -> DataFrame:
    """Per UTC day and customer class: invoices, amount and distinct customers."""
    inv = deduplicated_headers(records, ["CreatedTime", "CustomerType", "TotalAmount", "CustomerCardNo"])
    inv = inv.filter(F.col("CreatedTime").isNotNull()).select(
        utc_day(F.col("CreatedTime")).alias("day"),
        customer_class(F.col("CustomerType")).alias("customer_class"),
        "TotalAmount",
        "CustomerCardNo",
    )
    return reduce_by_key(
        inv,
        ["day", "customer_class"],
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("amount"),
        F.countDistinct("CustomerCardNo").alias("customers"),
    )


def tax_summary_daily(records: DataFrame) -> DataFrame:
    """Per UTC day: invoices, amount, the three taxes and the share of card payments."""
    inv = deduplicated_headers(records, ["CreatedTime", "TotalAmount", "CGST", "SGST", "CESS", "PaymentMethod"])
    inv = inv.filter(F.col("CreatedTime").isNotNull()).withColumn("day", utc_day(F.col("CreatedTime")))
    is_card = F.when(F.col("PaymentMethod") == "CARD", F.lit(1.0)).otherwise(F.lit(0.0))
    return reduce_by_key(
        inv,
        ["day"],
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("amount"),
        F.sum("CGST").alias("cgst"),
        F.sum("SGST").alias("sgst"),
        F.sum("CESS").alias("cess"),
        F.avg(is_card).alias("card_share"),
    )


def new_customers_daily(records: DataFrame) -> DataFrame:
    """Per UTC day: active cards, cards seen for the first time, and returning cards.

    Cards are first reduced to one row per card and day, so ordering a card's
    days to find its first one touches at most one row per active day, however
    many invoices the card has.
    """
    inv = deduplicated_headers(records, ["CustomerCardNo", "CreatedTime"]).filter(
        F.col("CustomerCardNo").isNotNull() & F.col("CreatedTime").isNotNull()
    )
    card_days = inv.select("CustomerCardNo", utc_day(F.col("CreatedTime")).alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("CustomerCardNo"))
    flagged = card_days.withColumn("is_new", (F.col("day") == first_day).cast("int"))
    out = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_cards"), F.sum("is_new").cast("bigint").alias("new_cards")
    )
    return out.withColumn("returning_cards", F.col("active_cards") - F.col("new_cards"))


def card_purchase_summary(records: DataFrame) -> DataFrame:
    """Per loyalty card: invoices, spend, first and last purchase, stores visited and PRIME invoices."""
    inv = deduplicated_headers(
        records, ["CustomerCardNo", "TotalAmount", "CreatedTime", "StoreID", "CustomerType"]
    ).filter(F.col("CustomerCardNo").isNotNull())
    return reduce_by_key(
        inv,
        ["CustomerCardNo"],
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("amount"),
        utc_time(F.min("CreatedTime")).alias("first_purchase"),
        utc_time(F.max("CreatedTime")).alias("last_purchase"),
        F.countDistinct("StoreID").alias("stores"),
        F.sum((F.col("CustomerType") == "PRIME").cast("int")).cast("bigint").alias("prime_invoices"),
    ).withColumn("prime_invoices", F.coalesce("prime_invoices", F.lit(0).cast("bigint")))


def basket_size_distribution(records: DataFrame) -> DataFrame:
    """Invoices by number of line items, with amount and share of all invoices."""
    inv = deduplicated_headers(records, ["TotalAmount", "item_count"])
    dist = reduce_by_key(
        inv, ["item_count"], F.count(F.lit(1)).alias("invoices"), F.sum("TotalAmount").alias("amount")
    )
    # The distribution has one row per basket size, so the total is taken over a tiny table.
    return dist.withColumn("share", F.col("invoices") / F.sum("invoices").over(Window.partitionBy()))


def _deduplicated_items(records: DataFrame, header: list[str]) -> DataFrame:
    kept = first_deliveries(records, header + ["InvoiceLineItems"])
    return flatten_items(kept, header + ["ItemCode", "ItemQty", "TotalValue"])


def item_sales(records: DataFrame) -> DataFrame:
    """Per item code: lines, quantity, revenue, invoices holding it and returned lines."""
    items = _deduplicated_items(records, ["InvoiceNumber"])
    return reduce_by_key(
        items,
        ["ItemCode"],
        F.count(F.lit(1)).alias("lines"),
        F.sum("ItemQty").cast("bigint").alias("quantity"),
        F.sum("TotalValue").alias("revenue"),
        F.countDistinct("InvoiceNumber").alias("invoices"),
        F.sum((F.col("ItemQty") < 0).cast("int")).cast("bigint").alias("returned_lines"),
    ).withColumn("returned_lines", F.coalesce("returned_lines", F.lit(0).cast("bigint")))


def returns_by_store(records: DataFrame) -> DataFrame:
    """Per store with returns: return lines, their value, invoices affected and share of all lines."""
    items = _deduplicated_items(records, ["InvoiceNumber", "StoreID"])
    is_return = F.coalesce((F.col("ItemQty") < 0) | (F.col("TotalValue") < 0), F.lit(False))
    per_store = reduce_by_key(
        items.withColumn("_ret", is_return),
        ["StoreID"],
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.col("_ret").cast("int")).cast("bigint").alias("return_lines"),
        F.sum(F.when(F.col("_ret"), F.col("TotalValue"))).alias("return_value"),
        F.countDistinct(F.when(F.col("_ret"), F.col("InvoiceNumber"))).alias("return_invoices"),
    )
    return per_store.filter(F.col("return_lines") > 0).select(
        "StoreID",
        "return_lines",
        "return_value",
        "return_invoices",
        (F.col("return_lines") / F.col("_lines")).alias("return_share"),
    )


def loyalty_points_comparison(records: DataFrame) -> DataFrame:
    """Per PRIME card: points promised by notifications against points granted per line, and the gap."""
    inv = deduplicated_headers(records, ["CustomerType", "CustomerCardNo", "TotalAmount", "InvoiceLineItems"])
    inv = inv.filter((F.col("CustomerType") == "PRIME") & F.col("CustomerCardNo").isNotNull())
    granted = F.aggregate(
        F.coalesce(F.transform("InvoiceLineItems", lambda i: line_points(i["TotalValue"]).cast("bigint")), F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"),
        lambda acc, p: acc + F.coalesce(p, F.lit(0).cast("bigint")),
    )
    per_card = reduce_by_key(
        inv.select("CustomerCardNo", earned_points(F.col("TotalAmount")).alias("_promised"), granted.alias("_granted")),
        ["CustomerCardNo"],
        F.sum("_promised").alias("notified_points"),
        F.sum("_granted").cast("bigint").alias("reward_points"),
    )
    return per_card.withColumn("gap", F.col("notified_points") - F.col("reward_points"))


def _decoded_headers(records: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    base = [f for f in fields if f != "item_count"] + (["InvoiceLineItems"] if "item_count" in fields else [])
    decoded = decode_records(records, base, keep=keep or [])
    if "item_count" in fields:
        decoded = decoded.withColumn("item_count", item_count("InvoiceLineItems")).drop("InvoiceLineItems")
    return decoded


def sales_totals(records: DataFrame) -> DataFrame:
    """The whole stream folded into one row: records, invoices, amount, extremes and items."""
    dec = _decoded_headers(records, ["InvoiceNumber", "TotalAmount", "CreatedTime", "item_count"])
    return reduce(
        dec,
        F.count(F.lit(1)).alias("records"),
        F.count("InvoiceNumber").alias("invoices"),
        exact_sum("TotalAmount").alias("amount"),
        F.max("TotalAmount").alias("max_amount"),
        F.min("CreatedTime").alias("first_created"),
        F.max("CreatedTime").alias("last_created"),
        F.sum("item_count").cast("bigint").alias("items"),
    )


def customer_type_counts(records: DataFrame) -> DataFrame:
    """Frequency of each raw CustomerType value over all records; null covers undecodable ones."""
    return count_by_value(_decoded_headers(records, ["CustomerType"]), "CustomerType")


def store_sales(records: DataFrame) -> DataFrame:
    """Running totals per store over every record: invoices, amount, items and home deliveries."""
    dec = _decoded_headers(records, ["StoreID", "TotalAmount", "DeliveryType", "item_count"])
    return reduce_by_key(
        dec,
        ["StoreID"],
        F.count(F.lit(1)).alias("invoices"),
        exact_sum("TotalAmount").alias("amount"),
        F.sum("item_count").cast("bigint").alias("items"),
        F.count(F.when(F.col("DeliveryType") == "HOME-DELIVERY", F.lit(1))).alias("home_deliveries"),
    )


def _timed_records(records: DataFrame) -> DataFrame:
    dec = _decoded_headers(records, ["CreatedTime", "StoreID", "TotalAmount"])
    return dec.filter(F.col("CreatedTime").isNotNull()).withColumn("event_time", _ts("CreatedTime"))


def tumbling_store_sales(records: DataFrame, size: str = "15 minutes") -> DataFrame:
    """Per store and tumbling event-time window: invoices and amount, late records included."""
    return window_agg(
        _timed_records(records),
        "event_time",
        size,
        [F.count(F.lit(1)).alias("invoices"), exact_sum("TotalAmount").alias("amount")],
        keys=["StoreID"],
    )


def store_panes(records: DataFrame, size: str = "15 minutes") -> DataFrame:
    """Invoices and amount per store and pane: the tumbling windows that longer, sliding ones are made of."""
    return tumbling_store_sales(records, size).withColumnsRenamed({"window_start": "pane_start", "window_end": "pane_end"})


def windows_of_panes(panes: DataFrame, panes_per_window: int = 4) -> DataFrame:
    """Sliding windows from panes; each pane, not each record, is given to the windows it lies in."""
    return windows_from_panes(panes, ["StoreID"], [F.sum("invoices").alias("invoices"), exact_sum("amount").alias("amount")], panes_per_window)


def sliding_store_sales(records: DataFrame) -> DataFrame:
    """Per store and one-hour window sliding by 15 minutes: invoices and amount."""
    return windows_of_panes(store_panes(records))


def approx_distinct_cards_by_store(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per store: records and a HyperLogLog sketch estimate of distinct cards, in bounded memory.

    Each store keeps one DataSketches HLL sketch of at most 2^``lg_k``
    registers (exact while a store has few cards); partial sketches are merged
    after the shuffle, so a store with a large share of the records costs no
    more memory than any other.
    """
    dec = _decoded_headers(records, ["StoreID", "CustomerCardNo"]).filter(F.col("StoreID").isNotNull())
    return reduce_by_key(
        dec,
        ["StoreID"],
        F.count(F.lit(1)).alias("invoices"),
        distinct_estimate("CustomerCardNo", lg_k).alias("est_customers"),
    )


def approx_basket_percentiles_by_store(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per store: invoices and approximate 50th, 90th and 99th percentiles of invoice amounts."""
    inv = deduplicated_headers(records, ["StoreID", "TotalAmount"]).filter(F.col("TotalAmount").isNotNull())
    q = F.percentile_approx("TotalAmount", [0.5, 0.9, 0.99], accuracy)
    out = reduce_by_key(inv, ["StoreID"], F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
    return out.select("StoreID", "invoices", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


SPELL_GAP_MS = DAY_MS


def card_activity_spells(records: DataFrame, gap_ms: int = SPELL_GAP_MS) -> DataFrame:
    """Per-card spells of deduplicated invoices: runs with no gap over ``gap_ms`` (exactly the gap continues)."""
    inv = deduplicated_headers(records, ["CustomerCardNo", "CreatedTime", "TotalAmount"]).filter(
        F.col("CustomerCardNo").isNotNull() & F.col("CreatedTime").isNotNull()
    )
    out = spells(inv, "CustomerCardNo", "CreatedTime", "TotalAmount", gap_ms)
    return out.select(
        "CustomerCardNo",
        utc_time("spell_start_ms").alias("spell_start"),
        utc_time("spell_end_ms").alias("spell_end"),
        F.col("events").alias("invoices"),
        "amount",
    )


REWARD_PAIRING_SECONDS = 300


def invoice_side(records: DataFrame) -> DataFrame:
    """Invoice records with a card, shaped as the left side of the invoice-reward join."""
    dec = decode_records(records, ["InvoiceNumber", "CustomerCardNo", "TotalAmount"], keep=["partition", "offset", "arrival"])
    return dec.filter(F.col("CustomerCardNo").isNotNull()).select(
        F.col("partition").alias("invoice_partition"),
        F.col("offset").alias("invoice_offset"),
        "InvoiceNumber",
        "CustomerCardNo",
        F.col("arrival").alias("invoice_arrival"),
        "TotalAmount",
    )


def reward_side(reward_records: DataFrame) -> DataFrame:
    """Reward changelog records with a key, shaped as the right side of the invoice-reward join."""
    from tillflow.plans.changelog import decode_reward_records

    dec = decode_reward_records(reward_records).filter(F.col("CustomerCardNo").isNotNull())
    return dec.select(
        F.col("CustomerCardNo").alias("reward_card"),
        F.col("partition").alias("reward_partition"),
        F.col("offset").alias("reward_offset"),
        F.col("updated_at").alias("reward_time"),
        "TotalPurchase",
        "AggregatedRewards",
    )


JOIN_COLUMNS = [
    "invoice_partition", "invoice_offset", "InvoiceNumber", "CustomerCardNo", "invoice_arrival", "TotalAmount",
    "reward_partition", "reward_offset", "reward_time", "TotalPurchase", "AggregatedRewards",
]


def pair_invoices_rewards(invoice_rows: DataFrame, reward_rows: DataFrame, seconds: int = REWARD_PAIRING_SECONDS) -> DataFrame:
    """Every (invoice, reward update) pair of one card with the update at most ``seconds`` after the invoice."""
    pairs = join_streams(
        invoice_rows,
        reward_rows,
        [("CustomerCardNo", "reward_card")],
        TimeBound("invoice_arrival", "reward_time", upper_seconds=seconds),
    )
    return pairs.select(*JOIN_COLUMNS)


def join_invoices_rewards(records: DataFrame, reward_records: DataFrame, seconds: int = REWARD_PAIRING_SECONDS) -> DataFrame:
    """Invoices paired with the reward updates of their card arriving within ``seconds`` after them."""
    return pair_invoices_rewards(invoice_side(records), reward_side(reward_records), seconds)


# DuckDB statements stating what some reports return (see plans.invoices).

SALES_TOTALS_SQL = f"""
SELECT count(*) AS records, count(InvoiceNumber) AS invoices, sum(TotalAmount) AS amount, max(TotalAmount) AS max_amount,
    min(CreatedTime) AS first_created, max(CreatedTime) AS last_created, CAST(sum(item_count) AS BIGINT) AS items
FROM ({DECODED_INVOICE_RECORDS_SQL})
"""

CUSTOMER_TYPE_COUNTS_SQL = f"""
SELECT CustomerType, count(*) AS count FROM ({DECODED_INVOICE_RECORDS_SQL}) GROUP BY CustomerType
"""

STORE_SALES_SQL = f"""
SELECT StoreID, count(*) AS invoices, sum(TotalAmount) AS amount, CAST(sum(item_count) AS BIGINT) AS items,
    count(*) FILTER (WHERE DeliveryType = 'HOME-DELIVERY') AS home_deliveries
FROM ({DECODED_INVOICE_RECORDS_SQL}) GROUP BY StoreID
"""

TUMBLING_STORE_SALES_SQL = f"""
SELECT make_timestamp(CreatedTime // 900000 * 900000 * 1000) AS window_start,
    make_timestamp((CreatedTime // 900000 + 1) * 900000 * 1000) AS window_end,
    StoreID, count(*) AS invoices, sum(TotalAmount) AS amount
FROM ({DECODED_INVOICE_RECORDS_SQL}) WHERE CreatedTime IS NOT NULL
GROUP BY 1, 2, StoreID
"""

DAILY_STORE_SALES_SQL = f"""
SELECT CAST(make_timestamp(CreatedTime * 1000) AS DATE) AS day, StoreID, count(*) AS invoices, sum(TotalAmount) AS amount,
    CAST(sum(item_count) AS BIGINT) AS items, count(DISTINCT CustomerCardNo) AS customers, avg(TotalAmount) AS avg_basket
FROM ({FIRST_DELIVERIES_SQL}) WHERE CreatedTime IS NOT NULL
GROUP BY 1, StoreID
"""

CARD_PURCHASE_SUMMARY_SQL = f"""
SELECT CustomerCardNo, count(*) AS invoices, sum(TotalAmount) AS amount,
    make_timestamp(min(CreatedTime) * 1000) AS first_purchase, make_timestamp(max(CreatedTime) * 1000) AS last_purchase,
    count(DISTINCT StoreID) AS stores, count(*) FILTER (WHERE CustomerType = 'PRIME') AS prime_invoices
FROM ({FIRST_DELIVERIES_SQL}) WHERE CustomerCardNo IS NOT NULL
GROUP BY CustomerCardNo
"""

NEW_CUSTOMERS_DAILY_SQL = f"""
WITH card_days AS (
    SELECT DISTINCT CustomerCardNo, CAST(make_timestamp(CreatedTime * 1000) AS DATE) AS day
    FROM ({FIRST_DELIVERIES_SQL}) WHERE CustomerCardNo IS NOT NULL AND CreatedTime IS NOT NULL
), firsts AS (SELECT CustomerCardNo, min(day) AS first_day FROM card_days GROUP BY CustomerCardNo)
SELECT day, count(*) AS active_cards, count(*) FILTER (WHERE day = first_day) AS new_cards,
    count(*) - count(*) FILTER (WHERE day = first_day) AS returning_cards
FROM card_days JOIN firsts USING (CustomerCardNo) GROUP BY day
"""

PAYMENT_MIX_BY_STORE_SQL = f"""
SELECT StoreID, PaymentMethod, count(*) AS invoices, sum(TotalAmount) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY StoreID) AS share
FROM ({FIRST_DELIVERIES_SQL}) GROUP BY StoreID, PaymentMethod
"""

_DAY_SQL = "CAST(make_timestamp(CreatedTime * 1000) AS DATE)"

CASHIER_DAILY_SALES_SQL = f"""
SELECT {_DAY_SQL} AS day, StoreID, CashierID, count(*) AS invoices, sum(TotalAmount) AS amount,
    make_timestamp(min(CreatedTime) * 1000) AS first_sale, make_timestamp(max(CreatedTime) * 1000) AS last_sale
FROM ({FIRST_DELIVERIES_SQL}) WHERE CreatedTime IS NOT NULL
GROUP BY 1, StoreID, CashierID
"""

CITY_DELIVERY_SALES_SQL = f"""
SELECT State, City, count(*) AS deliveries, sum(TotalAmount) AS amount,
    count(DISTINCT PinCode) AS pin_codes, count(DISTINCT CustomerCardNo) AS customers
FROM ({FIRST_DELIVERIES_SQL}) WHERE DeliveryType = 'HOME-DELIVERY'
GROUP BY State, City
"""

POS_TERMINAL_ACTIVITY_SQL = f"""
SELECT StoreID, PosID, count(*) AS invoices, sum(TotalAmount) AS amount,
    make_timestamp(min(CreatedTime) * 1000) AS first_sale, make_timestamp(max(CreatedTime) * 1000) AS last_sale,
    count(DISTINCT {_DAY_SQL}) AS active_days, count(DISTINCT CashierID) AS cashiers
FROM ({FIRST_DELIVERIES_SQL}) GROUP BY StoreID, PosID
"""

PRIME_NONPRIME_DAILY_SQL = f"""
SELECT {_DAY_SQL} AS day,
    CASE WHEN CustomerType = 'PRIME' THEN 'PRIME' WHEN CustomerType = 'NONPRIME' THEN 'NONPRIME' ELSE 'OTHER' END AS customer_class,
    count(*) AS invoices, sum(TotalAmount) AS amount, count(DISTINCT CustomerCardNo) AS customers
FROM ({FIRST_DELIVERIES_SQL}) WHERE CreatedTime IS NOT NULL
GROUP BY 1, 2
"""

TAX_SUMMARY_DAILY_SQL = f"""
SELECT {_DAY_SQL} AS day, count(*) AS invoices, sum(TotalAmount) AS amount, sum(CGST) AS cgst, sum(SGST) AS sgst,
    sum(CESS) AS cess, avg(CASE WHEN PaymentMethod = 'CARD' THEN 1.0 ELSE 0.0 END) AS card_share
FROM ({FIRST_DELIVERIES_SQL}) WHERE CreatedTime IS NOT NULL
GROUP BY 1
"""

HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(isodow({_DAY_SQL}) AS INTEGER) AS weekday, CAST(((CreatedTime % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour,
    count(*) AS invoices, sum(TotalAmount) AS amount, avg(item_count) AS avg_items
FROM ({FIRST_DELIVERIES_SQL}) WHERE CreatedTime IS NOT NULL
GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT item_count, count(*) AS invoices, sum(TotalAmount) AS amount, count(*) / sum(count(*)) OVER () AS share
FROM ({FIRST_DELIVERIES_SQL}) GROUP BY item_count
"""

_FIRST_ITEMS_SQL = ITEMS_OF_SQL.format(source=FIRST_DELIVERIES_SQL)

ITEM_SALES_SQL = f"""
SELECT ItemCode, count(*) AS lines, CAST(sum(ItemQty) AS BIGINT) AS quantity, sum(TotalValue) AS revenue,
    count(DISTINCT InvoiceNumber) AS invoices, count(*) FILTER (WHERE ItemQty < 0) AS returned_lines
FROM ({_FIRST_ITEMS_SQL}) GROUP BY ItemCode
"""

RETURNS_BY_STORE_SQL = f"""
SELECT StoreID, return_lines, return_value, return_invoices, return_lines / lines AS return_share FROM (
    SELECT StoreID, count(*) AS lines,
        count(*) FILTER (WHERE ItemQty < 0 OR TotalValue < 0) AS return_lines,
        sum(TotalValue) FILTER (WHERE ItemQty < 0 OR TotalValue < 0) AS return_value,
        count(DISTINCT InvoiceNumber) FILTER (WHERE ItemQty < 0 OR TotalValue < 0) AS return_invoices
    FROM ({_FIRST_ITEMS_SQL}) GROUP BY StoreID
) WHERE return_lines > 0
"""

_POINTS_SQL = (
    "CASE WHEN NOT isnan(TotalValue * 0.2) AND TotalValue * 0.2 > -2147483649 AND TotalValue * 0.2 < 2147483648 "
    "THEN CAST(trunc(TotalValue * 0.2) AS INTEGER) END"
)

LOYALTY_POINTS_COMPARISON_SQL = f"""
WITH inv AS (
    SELECT * FROM ({FIRST_DELIVERIES_SQL}) WHERE CustomerType = 'PRIME' AND CustomerCardNo IS NOT NULL
), promised AS (
    SELECT CustomerCardNo, sum(TotalAmount * 0.2) AS notified_points FROM inv GROUP BY CustomerCardNo
), granted AS (
    SELECT CustomerCardNo, CAST(coalesce(sum({_POINTS_SQL}), 0) AS BIGINT) AS reward_points
    FROM ({ITEMS_OF_SQL.format(source="SELECT * FROM inv")}) GROUP BY CustomerCardNo
)
SELECT p.CustomerCardNo, notified_points, coalesce(reward_points, 0) AS reward_points,
    notified_points - coalesce(reward_points, 0) AS gap
FROM promised p LEFT JOIN granted g USING (CustomerCardNo)
"""

SLIDING_STORE_SALES_SQL = f"""
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 3600000) * 1000) AS window_end,
    StoreID, count(*) AS invoices, sum(TotalAmount) AS amount
FROM (
    SELECT StoreID, TotalAmount, (CreatedTime // 900000 - k) * 900000 AS start_ms
    FROM ({DECODED_INVOICE_RECORDS_SQL}), range(4) AS r(k) WHERE CreatedTime IS NOT NULL
)
GROUP BY start_ms, StoreID
"""

CARD_ACTIVITY_SPELLS_SQL = f"""
WITH e AS (
    SELECT CustomerCardNo, CreatedTime, TotalAmount FROM ({FIRST_DELIVERIES_SQL})
    WHERE CustomerCardNo IS NOT NULL AND CreatedTime IS NOT NULL
), f AS (
    SELECT *, CASE WHEN CreatedTime - lag(CreatedTime) OVER w <= 86400000 THEN 0 ELSE 1 END AS starts
    FROM e WINDOW w AS (PARTITION BY CustomerCardNo ORDER BY CreatedTime)
), g AS (
    SELECT *, sum(starts) OVER (PARTITION BY CustomerCardNo ORDER BY CreatedTime ROWS UNBOUNDED PRECEDING) AS spell FROM f
)
SELECT CustomerCardNo, make_timestamp(min(CreatedTime) * 1000) AS spell_start, make_timestamp(max(CreatedTime) * 1000) AS spell_end,
    count(*) AS invoices, sum(TotalAmount) AS amount
FROM g GROUP BY CustomerCardNo, spell
"""

JOIN_INVOICES_REWARDS_SQL = f"""
SELECT i."partition" AS invoice_partition, i."offset" AS invoice_offset, i.InvoiceNumber, i.CustomerCardNo,
    i.arrival AS invoice_arrival, i.TotalAmount, r."partition" AS reward_partition, r."offset" AS reward_offset,
    r.updated_at AS reward_time, r.TotalPurchase, r.AggregatedRewards
FROM ({DECODED_INVOICE_RECORDS_SQL}) i
JOIN ({DECODE_REWARD_RECORDS_SQL}) r
  ON r.CustomerCardNo = i.CustomerCardNo AND r.updated_at >= i.arrival AND r.updated_at <= i.arrival + INTERVAL 5 MINUTE
"""

# Exact discrete quantiles. The report's sketch (accuracy 10,000) returns these
# exactly while a store has fewer invoices than that; beyond it the report's
# values stay within 1% of rank of these.
BASKET_PERCENTILES_BY_STORE_SQL = f"""
SELECT StoreID, count(*) AS invoices, quantile_disc(TotalAmount, 0.5) AS p50,
    quantile_disc(TotalAmount, 0.9) AS p90, quantile_disc(TotalAmount, 0.99) AS p99
FROM ({FIRST_DELIVERIES_SQL}) WHERE TotalAmount IS NOT NULL GROUP BY StoreID
"""

# Exact distinct counts; the report's HLL sketch (lgK 14) keeps exact coupon
# lists while a store has few distinct cards, so it matches them at that size.
DISTINCT_CARDS_BY_STORE_SQL = f"""
SELECT StoreID, count(*) AS invoices, CAST(count(DISTINCT CustomerCardNo) AS DOUBLE) AS est_customers
FROM ({DECODED_INVOICE_RECORDS_SQL}) WHERE StoreID IS NOT NULL GROUP BY StoreID
"""
