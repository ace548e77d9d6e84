"""Which items are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.plans.invoices import first_deliveries


def items_bought_together(records: DataFrame) -> DataFrame:
    """Every pair of items that an invoice holds, with how many invoices hold both and each, and the lift.

    An invoice, counted once however often it was delivered, holds an item if
    a line of it has a positive quantity. Pairs are formed inside the invoice;
    an item paired with itself counts the invoices that hold it, and the pair
    of nulls counts all of them.
    """
    lines = F.filter("InvoiceLineItems", lambda line: line["ItemCode"].isNotNull() & (line["ItemQty"] > 0))
    baskets = first_deliveries(records, ["InvoiceLineItems"]).select(F.array_sort(F.array_distinct(lines["ItemCode"])).alias("items"))
    pair = lambda a, b: F.struct(a.alias("item_a"), b.alias("item_b"))
    pairs = F.flatten(F.transform("items", lambda a, k: F.transform(F.slice("items", k + 1, F.size("items")), lambda b: pair(a, b))))
    nothing = F.lit(None).cast("string")
    held = baskets.filter(F.size("items") > 0).select(F.explode(F.concat(F.array(pair(nothing, nothing)), pairs)).alias("pair"))
    counts = held.groupBy("pair.item_a", "pair.item_b").agg(F.count(F.lit(1)).alias("together"))

    single = counts.filter(F.col("item_a") == F.col("item_b"))
    of_a = single.select("item_a", F.col("together").alias("invoices_a"))
    of_b = single.select("item_b", F.col("together").alias("invoices_b"))
    total = counts.filter(F.col("item_a").isNull()).select(F.col("together").alias("total"))
    joined = counts.filter(F.col("item_a") != F.col("item_b")).join(of_a, "item_a").join(of_b, "item_b").join(F.broadcast(total))
    lift = F.col("together") * F.col("total") / (F.col("invoices_a").cast("double") * F.col("invoices_b"))
    return joined.select("item_a", "item_b", "together", "invoices_a", "invoices_b", lift.alias("lift"))
