"""Physical plans: per-record jobs stay shuffle-free, aggregations combine before shuffling,
payloads are parsed once, and scans read only the columns a query needs."""

from __future__ import annotations

import re

import pytest

from tillflow import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PER_RECORD = ["flatten_invoice_records", "loyalty_notifications", "low_latency_notifications", "topic_as_text", "flatten_typed_invoices", "decode_invoices"]


@pytest.mark.parametrize("name", PER_RECORD)
def test_per_record_queries_do_not_shuffle(spark, small_dir, name):
    plan = _plan(getattr(Q, name)(spark, small_dir))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["customer_rewards_from_invoices", "store_sales", "text_file_stats", "approx_distinct_cards_by_store"])
def test_aggregations_combine_before_the_shuffle(spark, small_dir, name):
    plan = _plan(getattr(Q, name)(spark, small_dir))
    first_exchange = plan.index("Exchange")
    assert "partial_" in plan[first_exchange:], "no map-side partial aggregate below the first shuffle"


def test_word_count_job_plan_is_partial(spark, small_dir):
    from tillflow.plans.text import word_count

    plan = _plan(word_count(Q.table(spark, small_dir, "text_lines")))
    assert "partial_count" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(Q.loyalty_notifications(spark, small_dir))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert read == "value:binary"
    plan = _plan(Q.store_sales(spark, small_dir))
    assert re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1) == "value:binary"


def test_deduplication_limits_each_group_before_the_shuffle(spark, small_dir):
    plan = _plan(Q.deduplicate_invoices(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_join_is_bucketed_on_card_and_time(spark, small_dir):
    plan = _plan(Q.join_invoices_rewards(spark, small_dir))
    assert re.search(r"Join \[CustomerCardNo#\d+, _bucket#\d+L?\], \[reward_card#\d+, _rbucket#\d+L?\]", plan)
