"""Published reward totals against totals recomputed from the line items they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.avro_codec import decode_avro
from tillflow.functions.loyalty import LOYALTY_RATE, reward_totals
from tillflow.functions.records import decode_once
from tillflow.plans.changelog import latest_rewards
from tillflow.plans.rewards import PRIME
from tillflow.schemas import line_item_avro_schema

PURCHASE_TOLERANCE = 0.005


def reward_drift(spark: SparkSession, item_records: DataFrame, reward_records: DataFrame) -> DataFrame:
    """Per card: the newest published totals, the recomputed ones, resent line items, and how they compare.

    ``status`` is 'unpublished' for a card without a changelog record,
    'unbacked' for one without a PRIME line item, 'match' if both totals
    agree, else 'drift'. Null is one card.
    """
    payload = F.struct(F.sha2("key", 256), F.sha2("value", 256)).alias("payload")
    items = decode_once(item_records, [payload], decode_avro(spark, F.col("value"), line_item_avro_schema()), "item")
    recomputed = items.select("payload", "item.CustomerType", "item.CustomerCardNo", "item.TotalValue").filter(F.col("CustomerType") == PRIME)
    recomputed = recomputed.groupBy("CustomerCardNo").agg(
        *reward_totals(F.col("TotalValue"), LOYALTY_RATE), (F.count(F.lit(1)) - F.countDistinct("payload")).alias("resent")
    )
    recomputed = recomputed.select(
        F.col("CustomerCardNo").alias("card"), F.col("TotalPurchase").alias("recomputed_purchase"), F.col("AggregatedRewards").alias("recomputed_points"), "resent"
    )
    published = latest_rewards(reward_records).select(
        "CustomerCardNo", F.col("TotalPurchase").alias("published_purchase"), F.col("AggregatedRewards").alias("published_points"), "updates"
    )
    both = published.join(recomputed, F.col("CustomerCardNo").eqNullSafe(F.col("card")), "full")
    purchase, other = F.col("published_purchase"), F.col("recomputed_purchase")
    same_purchase = (purchase.isNull() & other.isNull()) | F.coalesce(F.abs(purchase - other) <= PURCHASE_TOLERANCE, F.lit(False))
    same = same_purchase & F.col("published_points").eqNullSafe(F.col("recomputed_points"))
    return both.select(
        F.coalesce("CustomerCardNo", "card").alias("CustomerCardNo"),
        "published_purchase",
        "published_points",
        "recomputed_purchase",
        "recomputed_points",
        F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent_lines"),
        F.when(F.col("updates").isNull(), "unpublished").when(F.col("resent").isNull(), "unbacked").when(same, "match").otherwise("drift").alias("status"),
    )
