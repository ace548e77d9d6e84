"""Each streaming job run over the odd tables equals the batch plan over the same rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillflow import queries as Q
from tillflow.sources.topics import topic_table
from tillflow.streaming import jobs
from tillflow.streaming.runner import supervise
from tests.test_streaming import MS0, Topic, invoice


def _records(odd_dir):
    return f"{odd_dir}/invoice_records.parquet"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_notification_jobs(spark, odd_dir, workdir):
    supervise(jobs.loyalty_notifications(spark, _records(odd_dir), f"{workdir}/notes", f"{workdir}/ck1", trigger="available_now"), 180)
    got = topic_table(spark, f"{workdir}/notes").select(F.col("key").cast("string"), F.col("value").cast("string"))
    assert Counter(_rows(got)) == Counter(_rows(Q.loyalty_notifications(spark, odd_dir)))
    supervise(jobs.loyalty_notifications_once(spark, _records(odd_dir), f"{workdir}/once", f"{workdir}/ck2", trigger="available_now"), 180)
    once = topic_table(spark, f"{workdir}/once").select(F.col("key").cast("string"), F.col("value").cast("string"))
    assert Counter(_rows(once)) == Counter(_rows(Q.loyalty_notifications_once(spark, odd_dir)))


def test_sales_corrections_are_appended(spark, workdir):
    day, topic, sink = 24 * 3_600_000, Topic(f"{workdir}/t"), f"{workdir}/reports"
    reports = lambda: sorted((r["StoreID"], r["reported_on"].day, r["version"], r["new_invoices"], r["invoices"], r["amount"]) for r in spark.read.parquet(sink).collect())
    topic.add([invoice("1", MS0, store="A", values=(1.0,)), invoice("2", MS0, store="B", values=(2.0,))], arrival_ms=MS0)
    jobs.daily_sales_corrections(spark, topic.folder, sink)
    topic.add([invoice("3", MS0, store="A", values=(4.0,)), invoice("1", MS0, store="A", values=(1.0,))], arrival_ms=MS0 + 2 * day)
    topic.add([invoice("4", MS0, store="A", values=(8.0,))], arrival_ms=MS0 + 3 * day)
    jobs.daily_sales_corrections(spark, topic.folder, sink, through="2026-03-04")
    want = [("A", 2, 1, 1, 1, 1.0), ("A", 4, 2, 1, 2, 5.0), ("B", 2, 1, 1, 1, 2.0)]
    assert reports() == want
    jobs.daily_sales_corrections(spark, topic.folder, sink)
    jobs.daily_sales_corrections(spark, topic.folder, sink)
    assert reports() == sorted([*want, ("A", 5, 3, 1, 3, 13.0)])
