"""Malformed payloads, impossible times and lagging partitions. All payloads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tests.test_streaming import MS0, Topic, invoice
from tillflow.functions.json_codec import decode_json, is_json_object, payload_text
from tillflow.functions.times import utc_day, utc_time
from tillflow.plans import sales
from tillflow.schemas import invoice_schema
from tillflow.streaming import jobs
from tillflow.streaming.runner import supervise

INVOICE = json.dumps(
    {
        "InvoiceNumber": "1",
        "TotalAmount": 3.5,
        "InvoiceLineItems": [{"ItemCode": "a", "ItemQty": 1, "TotalValue": 1.5}, {"ItemCode": "b", "ItemQty": 2, "TotalValue": 2.0}],
    }
)


@pytest.mark.parametrize("fields", [["InvoiceNumber"], ["InvoiceNumber", "InvoiceLineItems"], None])
def test_an_invoice_cut_anywhere_gives_nulls(spark, fields):
    texts = spark.createDataFrame([(INVOICE[:n],) for n in range(len(INVOICE))], "text string")
    assert texts.filter(decode_json("text", invoice_schema(fields)).isNotNull()).count() == 0


def test_values_of_another_type_are_null(spark):
    mistyped = {
        "InvoiceNumber": True, "StoreID": 5, "PosID": {"a": 1}, "CashierID": ["x"], "CustomerType": "5", "TotalAmount": "12", "CreatedTime": "7",
        "DeliveryAddress": {"City": 1.5, "State": "S"}, "InvoiceLineItems": [{"ItemCode": 7, "ItemDescription": "", "TotalValue": 2}],
    }
    payload = spark.createDataFrame([(json.dumps(mistyped),)], "text string")
    got = payload.select(decode_json("text", invoice_schema()).alias("i")).first()["i"].asDict(recursive=True)
    held = {name: value for name, value in got.items() if value is not None}
    assert held.pop("DeliveryAddress") == {"AddressLine": None, "City": None, "State": "S", "PinCode": None, "ContactNumber": None}
    assert held.pop("InvoiceLineItems") == [{"ItemCode": None, "ItemDescription": "", "ItemPrice": None, "ItemQty": None, "TotalValue": 2.0}]
    assert held == {"CustomerType": "5"}


def test_only_one_whole_object_is_an_object(spark):
    bad = ["{} x", "{}{}", "{}}", "{}]", "[{}]", "1", '"a"', "null", "", '{"a":1},{"v":{}', "{'a':1}"]
    good = ["{}", ' {"a": [1, {"b": null}]} ', INVOICE]
    texts = spark.createDataFrame([(t,) for t in bad + good], "text string")
    assert [r[0] for r in texts.select(is_json_object(F.col("text"))).collect()] == [False] * len(bad) + [True] * len(good)


def test_bytes_that_are_not_text_read_as_null(spark):
    values = spark.createDataFrame([(b'{"InvoiceNumber":"\xff"}',)], "value binary")
    assert values.select(payload_text("value")).first()[0] is None


def test_times_out_of_range_are_null(spark):
    times = spark.createDataFrame([(0,), (1_772_409_600_000_000_000,), (-(1 << 63),), (None,)], "ms long")
    got = times.select(utc_day(F.col("ms")), utc_time("ms").isNull()).collect()
    assert [r[0] for r in got] == [dt.date(1970, 1, 1), None, None, None]
    assert [r[1] for r in got] == [False, True, True, True]


def test_one_impossible_time_does_not_stop_reports(spark, workdir):
    topic = Topic(f"{workdir}/t")
    topic.add([invoice("1", MS0), invoice("2", MS0 * 1_000_000)])
    records = spark.read.parquet(topic.folder)
    assert sum(r["invoices"] for r in rows(sales.daily_store_sales(records))) == 2
    rows(sales.tumbling_store_sales(records))
    supervise(jobs.land_invoices_table(spark, topic.folder, f"{workdir}/out", f"{workdir}/ck", trigger="available_now"))
    assert spark.read.parquet(f"{workdir}/out").count() == 2


class FailsLast:
    """Stands in for a query that fails between the check for errors and the check for running queries."""

    calls = 0

    @property
    def isActive(self):
        self.calls += 1
        return self.calls == 1

    def exception(self):
        return None if self.calls <= 1 else RuntimeError("failed")

    def awaitTermination(self, timeout):
        return None


def test_supervise_raises_a_late_failure():
    with pytest.raises(RuntimeError):
        supervise([FailsLast()])
