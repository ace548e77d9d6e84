"""Standalone streaming jobs: each reads a source, runs a plan, writes a sink, with its own checkpoint.

Every job is a function of the session and the source, sink and checkpoint
locations that starts its streaming queries and returns them; ``main`` runs
one by name from the command line::

    python -m tillflow.streaming.jobs word-count --source lines/ --sink counts/ --checkpoint ckpt/

Topic locations are ``kafka://servers`` or Parquet folders in Kafka's record
layout (see ``tillflow.sources.topics``). Restarting a job on the same
checkpoint resumes after its last committed batch.
"""

from __future__ import annotations

import argparse
import sys
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.json_codec import JSON_OPTIONS
from tillflow.functions.times import utc_day, utc_time
from tillflow.operators.dedup import drop_redeliveries, first_arrivals
from tillflow.operators.flatten import flatten_items
from tillflow.operators.spells import open_spells, streamed_spells
from tillflow.operators.timers import digests, open_digests, silences
from tillflow.operators.windows import window_agg
from tillflow.plans import changelog, inferred, invoices, line_items, rewards, sales, text
from tillflow.schemas import INVOICE
from tillflow.sinks.files import write_files
from tillflow.sinks.tables import batch_writer, exists, write_first, write_snapshot, write_upsert
from tillflow.sinks.topics import publish_batch, publish_table, write_topic
from tillflow.sources.files import infer_schema, read_files, read_lines
from tillflow.sources.topics import create_topic, is_kafka, read_topic, topic_table
from tillflow.streaming.runner import Trigger, start, state_width, stop_all, supervise

INVOICES_TOPIC = "invoices"
NOTIFICATIONS_TOPIC = "notifications"
ITEMS_TOPIC = "invoice-items"
REWARDS_TOPIC = "customer-rewards"
ONE_MINUTE = "1 minute"
# As long as the topic keeps records: how long an invoice may be delivered again, and how far
# a topic partition may lag behind the others where results wait for all of them.
RETENTION = "7 days"
DELIVERY_ORDER = ["arrival", "partition", "offset"]


def word_count(
    spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None, max_files: int | None = None
) -> list[StreamingQuery]:
    """Running count of every word in a stream of text lines, kept as a snapshot table at ``sink``."""
    counts = text.word_count(read_lines(spark, source, max_files=max_files))
    return [write_snapshot(counts, sink, checkpoint, trigger=trigger, name="word_count")]


def flatten_invoice_files(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = ONE_MINUTE,
    max_files: int = 1,
    archive_dir: str | None = None,
    shares: list[str] | None = None,
) -> list[StreamingQuery]:
    """JSON invoice files landing in ``source`` flattened to 15-column line items appended as JSON files.

    The schema is inferred from the files present at start; one new file per
    micro-batch on a one-minute trigger by default. With ``archive_dir`` each
    processed file is moved there once its batch has committed, which keeps
    the landing folder (and its listing) small; files are never deleted.

    A micro-batch of one small file is mostly fixed cost. ``shares`` lets
    several queries work side by side: name patterns of which every file
    matches exactly one. Each query takes its own files one by one and appends
    to ``share=N`` below ``sink``, with its checkpoint in ``N`` below
    ``checkpoint``; keep the patterns when restarting.
    """
    schema = infer_schema(spark, source, "json", JSON_OPTIONS)

    def flatten(sink: str, checkpoint: str, name: str, only: dict[str, str]) -> StreamingQuery:
        files = read_files(
            spark,
            source,
            "json",
            schema=schema,
            max_files=max_files,
            clean="archive" if archive_dir else None,
            archive_dir=archive_dir,
            options=JSON_OPTIONS | only,
        )
        return write_files(flatten_items(files, "files"), sink, checkpoint, "json", trigger=trigger, name=name)

    if not shares:
        return [flatten(sink, checkpoint, "flatten_invoice_files", {})]
    return [
        flatten(f"{sink}/share={n}", f"{checkpoint}/{n}", f"flatten_invoice_files_{n}", {"pathGlobFilter": pattern}) for n, pattern in enumerate(shares)
    ]


def flatten_invoice_records(
    spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = ONE_MINUTE, topic: str = INVOICES_TOPIC
) -> list[StreamingQuery]:
    """Invoice records from the start of the topic flattened to 14-column line items appended as JSON files."""
    items = rewards.invoice_line_items(read_topic(spark, source, topic), "records")
    return [write_files(items, sink, checkpoint, "json", trigger=trigger, name="flatten_invoice_records")]


def loyalty_notifications(
    spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None, topic: str = INVOICES_TOPIC
) -> list[StreamingQuery]:
    """One notification per invoice record, published to the notifications topic in append mode."""
    notes = rewards.notifications_from_records(read_topic(spark, source, topic))
    return [write_topic(notes, sink, NOTIFICATIONS_TOPIC, checkpoint, trigger=trigger, name="loyalty_notifications")]


def invoice_fan_out(
    spark: SparkSession,
    source: str,
    notifications_sink: str,
    items_sink: str,
    checkpoint: str,
    trigger: Trigger = None,
    topic: str = INVOICES_TOPIC,
) -> list[StreamingQuery]:
    """One decoded invoice stream feeding two independent queries, each with its own checkpoint.

    ``notify`` publishes four-field notifications to a topic; ``flatten``
    appends 15-column line items as JSON files. They progress and restart
    independently; ``supervise`` stops both when either fails.
    """
    decoded = invoices.decode_records(read_topic(spark, source, topic), keep=[])
    outputs = rewards.fan_out_outputs(decoded)
    notify = write_topic(
        outputs["notifications"], notifications_sink, NOTIFICATIONS_TOPIC, f"{checkpoint}/notify", trigger=trigger, name="notify"
    )
    flatten = write_files(
        flatten_items(decoded, "files"), items_sink, f"{checkpoint}/flatten", "json", trigger=trigger, name="flatten"
    )
    return [notify, flatten]


def publish_line_items_avro(
    spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None, topic: str = INVOICES_TOPIC
) -> list[StreamingQuery]:
    """Invoice records flattened to 15-field line items and published as header-less Avro keyed by invoice."""
    items = rewards.invoice_line_items(read_topic(spark, source, topic), "avro")
    messages = line_items.line_item_messages(spark, items)
    return [write_topic(messages, sink, ITEMS_TOPIC, checkpoint, trigger=trigger, name="publish_line_items_avro")]


def publish_line_items_once(
    spark: SparkSession, source: str, sink: str, seen: str, checkpoint: str, trigger: Trigger = None
) -> list[StreamingQuery]:
    """Publish each invoice's Avro line items once, from the first of its deliveries that is read.

    ``seen`` is a batch table of the invoices published so far. The job's
    state knows their numbers for all time, so an invoice counts as new unless
    it was published, however old it is. Copies of an invoice hold the same
    items, so any of those in one micro-batch may go.
    """
    decoded = invoices.decode_records(read_topic(spark, source, INVOICES_TOPIC))

    def publish(landed: DataFrame, batch_id: int) -> None:
        publish_batch(line_items.line_item_messages(spark, flatten_items(landed, "avro")), sink, ITEMS_TOPIC, batch_id)

    create_topic(spark, sink)
    return [write_first(decoded, seen, ["InvoiceNumber"], None, checkpoint, trigger=trigger, name="publish_line_items_once", then=publish)]


def _decoded_items(spark: SparkSession, source: str, topic: str) -> DataFrame:
    return line_items.decode_item_records(spark, read_topic(spark, source, topic))


def customer_rewards(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    quarantine: str | None = None,
    trigger: Trigger = None,
    topic: str = ITEMS_TOPIC,
) -> list[StreamingQuery]:
    """Running reward totals per PRIME card from Avro line items, changed cards published each batch.

    Output is update mode: every batch sends the cards whose totals changed,
    as JSON keyed by card, to the customer-rewards topic. Records that do not
    decode go to ``quarantine`` with their coordinates instead of failing.
    """
    decoded = _decoded_items(spark, source, topic)
    totals = rewards.rewards_per_card(decoded.filter(F.col("decoded")))
    queries = [
        write_topic(
            rewards.reward_messages(totals), sink, REWARDS_TOPIC, f"{checkpoint}/rewards", mode="update", trigger=trigger, name="customer_rewards"
        )
    ]
    if quarantine:
        bad = decoded.filter(~F.col("decoded")).select("partition", "offset", "timestamp")
        queries.append(write_files(bad, quarantine, f"{checkpoint}/quarantine", "parquet", trigger=trigger, name="undecodable_items"))
    return queries


def rewards_snapshot(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = None,
    topic: str = ITEMS_TOPIC,
    count_lines: bool = False,
) -> list[StreamingQuery]:
    """Reward totals per PRIME card from Avro line items, the full table replaced after each batch."""
    totals = rewards.rewards_per_card(_decoded_items(spark, source, topic).filter(F.col("decoded")), count_lines=count_lines)
    return [write_snapshot(totals, sink, checkpoint, trigger=trigger, name="rewards_snapshot")]


def rewards_upsert(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = None,
    topic: str = ITEMS_TOPIC,
    max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Reward totals per PRIME card kept in an upsert table: each batch's changed cards replace their rows.

    The table's data folder is also the job's changelog: one row per card per
    batch in which its totals changed, tagged with the batch id (see
    ``tillflow.sinks.tables.read_changelog``).
    """
    items = line_items.decode_item_records(spark, read_topic(spark, source, topic, max_per_trigger=max_per_trigger))
    totals = rewards.rewards_per_card(items.filter(F.col("decoded")))
    return [write_upsert(totals, sink, ["CustomerCardNo"], checkpoint, trigger=trigger, name="rewards_upsert")]


def rewards_from_invoices(
    spark: SparkSession,
    source: str,
    items_topic: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = "available_now",
    count_lines: bool = False,
) -> list[StreamingQuery]:
    """Two chained jobs through an Avro line-item topic: invoices to line items, line items to a snapshot of totals.

    With a draining trigger the first stage finishes before the second
    starts; with a continuing trigger both run side by side.
    """
    first = publish_line_items_avro(spark, source, items_topic, f"{checkpoint}/items", trigger=trigger)
    if trigger in ("available_now", "once"):
        supervise(first)
    try:
        create_topic(spark, items_topic)
        return first + rewards_snapshot(spark, items_topic, sink, f"{checkpoint}/rewards", trigger=trigger, count_lines=count_lines)
    except Exception:
        stop_all(first)
        raise


def _first_deliveries_stream(records: DataFrame, fields: list[str], within: str = RETENTION) -> DataFrame:
    decoded = invoices.decode_records(records, list(dict.fromkeys(["InvoiceNumber"] + fields)))
    return drop_redeliveries(decoded.filter(F.col("InvoiceNumber").isNotNull()), ["InvoiceNumber"], within)


def deduplicate_invoices(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None) -> list[StreamingQuery]:
    """The first delivery of every invoice in a batch table; invoice numbers are remembered while the topic keeps records."""
    fields = ["CreatedTime", "StoreID", "CustomerType", "CustomerCardNo", "TotalAmount"]
    decoded = invoices.decode_records(read_topic(spark, source, INVOICES_TOPIC), ["InvoiceNumber", *fields])
    return [
        write_first(decoded, sink, ["InvoiceNumber"], DELIVERY_ORDER, checkpoint, trigger=trigger, name="deduplicate_invoices", remember=timedelta(days=7))
    ]


def land_first_deliveries(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None) -> list[StreamingQuery]:
    """Land each invoice's first delivery once, with all decoded fields, in a batch table partitioned by UTC day.

    The table has the shape ``plans.invoices.first_deliveries`` produces, so
    every report over first deliveries can read it instead of decoding and
    deduplicating the topic again.
    """
    decoded = invoices.decode_records(read_topic(spark, source, INVOICES_TOPIC)).withColumn("day", utc_day(F.col("CreatedTime")))
    return [
        write_first(
            decoded, sink, ["InvoiceNumber"], DELIVERY_ORDER, checkpoint, trigger=trigger, name="land_first_deliveries", partition_by=["day"]
        )
    ]


def loyalty_notifications_once(
    spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None, within: str = RETENTION
) -> list[StreamingQuery]:
    """One notification per invoice number; seen invoices are remembered for ``within`` of clock time."""
    kept = _first_deliveries_stream(read_topic(spark, source, INVOICES_TOPIC), ["CustomerCardNo", "TotalAmount"], within)
    notes = rewards.loyalty_notifications(kept)
    return [write_topic(notes, sink, NOTIFICATIONS_TOPIC, checkpoint, trigger=trigger, name="loyalty_notifications_once")]


def customer_rewards_deduplicated(
    spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None, within: str = RETENTION
) -> list[StreamingQuery]:
    """Reward totals per PRIME card with each invoice counted once; deduplicated before flattening."""
    kept = _first_deliveries_stream(
        read_topic(spark, source, INVOICES_TOPIC), ["CustomerType", "CustomerCardNo", "InvoiceLineItems"], within
    )
    totals = rewards.rewards_per_card(flatten_items(kept, ["CustomerType", "CustomerCardNo", "TotalValue"]))
    return [write_snapshot(totals, sink, checkpoint, trigger=trigger, name="customer_rewards_deduplicated")]


def incremental_line_item_load(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """One scheduled run: drain the new invoice records into the 14-column line-item table, then stop.

    The file sink commits each batch once, so a run killed midway and started
    again resumes after the last committed batch, with no gaps or copies.
    """
    records = read_topic(spark, source, INVOICES_TOPIC, max_per_trigger=max_per_trigger)
    items = rewards.invoice_line_items(records, "records")
    return [write_files(items, sink, checkpoint, "parquet", trigger="available_now", name="incremental_line_item_load")]


def land_invoices_table(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None) -> list[StreamingQuery]:
    """Invoice records landed once each as typed rows in a table partitioned by UTC day (null day its own)."""
    landed = invoices.landed_invoices(read_topic(spark, source, INVOICES_TOPIC))
    return [write_files(landed, sink, checkpoint, "parquet", trigger=trigger, name="land_invoices_table", partition_by=["day"])]


def low_latency_notifications(
    spark: SparkSession, source: str, sink: str, checkpoint: str, interval: str = "1 second"
) -> list[StreamingQuery]:
    """Notifications as a stateless per-record stream on the continuous trigger (Kafka in and out).

    ``interval`` is how often positions are checkpointed; after a failure,
    records since the last checkpoint are written again (at least once).
    """
    if not (is_kafka(source) and is_kafka(sink)):
        raise ValueError("continuous processing needs Kafka as source and sink")
    notes = rewards.notifications_from_records(read_topic(spark, source, INVOICES_TOPIC))
    return [write_topic(notes, sink, NOTIFICATIONS_TOPIC, checkpoint, trigger=("continuous", interval), name="low_latency_notifications")]


def late_aware_store_sales(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = None,
    lateness: str = "30 minutes",
    size: str = "15 minutes",
    max_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Final store sales per tumbling window, appended once each window closes.

    Records later than ``lateness`` behind the largest event time seen are
    dropped, and window state is released as the watermark passes.
    """
    records = read_topic(spark, source, INVOICES_TOPIC, max_per_trigger=max_per_trigger)
    timed = invoices.decode_records(records, ["CreatedTime", "StoreID", "TotalAmount"], keep=[])
    timed = timed.filter(F.col("CreatedTime").isNotNull()).withColumn("event_time", utc_time("CreatedTime"))
    windows = window_agg(
        timed.withWatermark("event_time", lateness),
        "event_time",
        size,
        [F.count(F.lit(1)).alias("invoices"), F.sum("TotalAmount").alias("amount")],
        keys=["StoreID"],
    )
    return [write_files(windows, sink, checkpoint, "parquet", trigger=trigger, name="late_aware_store_sales")]


def card_activity_spells(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = None,
    gap_ms: int = sales.SPELL_GAP_MS,
    lateness: str = RETENTION,
) -> list[StreamingQuery]:
    """Per-card spells, each written once 24 hours of event time and the lateness have passed since its last invoice.

    Redeliveries are dropped on the event-time watermark first (copies carry
    the same CreatedTime); ``lateness`` must cover how late records arrive.
    """
    records = read_topic(spark, source, INVOICES_TOPIC)
    decoded = invoices.decode_records(records, ["InvoiceNumber", "CustomerCardNo", "CreatedTime", "TotalAmount"], keep=[])
    decoded = decoded.withColumn("event_time", utc_time("CreatedTime")).dropna(subset=["InvoiceNumber", "CustomerCardNo", "event_time"])
    once = decoded.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["InvoiceNumber"])
    found = streamed_spells(once, "CustomerCardNo", "event_time", "TotalAmount", gap_ms).withColumnRenamed("events", "invoices")
    return [write_files(found, sink, checkpoint, "parquet", trigger=trigger, name="card_activity_spells")]


def card_activity_spells_table(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """After a bounded run of ``card_activity_spells``: the spells it emitted plus those still open in its state."""
    still_open = open_spells(spark, checkpoint, "CustomerCardNo").withColumnRenamed("events", "invoices")
    return spark.read.parquet(sink).unionByName(still_open)


def silent_terminals(
    spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None, gap: timedelta = timedelta(hours=24), lag: str = "10 minutes"
) -> list[StreamingQuery]:
    """An alert for every terminal from which no invoice has arrived for ``gap``, raised while it is silent.

    Arrival time of the whole topic drives the clock, so a terminal needs no
    further record for its alert; ``lag`` is how far topic partitions may lag
    behind each other. A terminal is forgotten with its alert.
    """
    decoded = invoices.decode_records(read_topic(spark, source, INVOICES_TOPIC), ["StoreID", "PosID"], keep=["arrival"])
    alerts = silences(decoded, ["StoreID", "PosID"], "arrival", gap, lag).withColumnRenamed("last", "last_arrival")
    return [write_files(alerts, sink, checkpoint, "parquet", trigger=trigger, name="silent_terminals")]


def loyalty_digest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: Trigger = None, span: timedelta = timedelta(hours=24), lag: str = "10 minutes"
) -> list[StreamingQuery]:
    """At most one notification per card in ``span``: it gathers the purchases since the first one not yet notified.

    Each invoice number counts once while the topic keeps its deliveries. The
    digest goes to the notifications topic when it falls due, even if the card
    buys nothing more.
    """
    fields = ["InvoiceNumber", "CustomerCardNo", "TotalAmount"]
    decoded = invoices.decode_records(read_topic(spark, source, INVOICES_TOPIC), fields, keep=["arrival"])
    # A record without a number is no invoice, but its arrival still moves the time on.
    card = F.when(F.col("InvoiceNumber").isNotNull(), F.col("CustomerCardNo"))
    sent = digests(decoded.withColumn("CustomerCardNo", card), "CustomerCardNo", "InvoiceNumber", "arrival", "TotalAmount", span, timedelta(days=7), lag)
    return [write_topic(rewards.digest_messages(sent, span), sink, NOTIFICATIONS_TOPIC, checkpoint, trigger=trigger, name="loyalty_digest")]


def loyalty_digest_table(spark: SparkSession, sink: str, checkpoint: str, span: timedelta = timedelta(hours=24)) -> DataFrame:
    """After a bounded run of ``loyalty_digest``: the digests it sent, and those still open in its state."""
    sent = rewards.decode_digests(topic_table(spark, sink, NOTIFICATIONS_TOPIC))
    return sent.unionByName(rewards.digest_columns(open_digests(spark, checkpoint, "CustomerCardNo"), span))


def join_invoices_rewards(
    spark: SparkSession,
    invoices_source: str,
    rewards_source: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = None,
    delay: str = RETENTION,
) -> list[StreamingQuery]:
    """Stream-stream join of invoices with the reward updates of their card arriving within five minutes.

    Watermarks on both arrival times let Spark drop each side's state once no
    future partner can arrive; every pair is appended once.
    """
    left = sales.invoice_side(read_topic(spark, invoices_source, INVOICES_TOPIC)).withWatermark("invoice_arrival", delay)
    right = sales.reward_side(read_topic(spark, rewards_source, REWARDS_TOPIC)).withWatermark("reward_time", delay)
    pairs = sales.pair_invoices_rewards(left, right)
    return [write_files(pairs, sink, checkpoint, "parquet", trigger=trigger, name="join_invoices_rewards")]


def reward_confirmations(
    spark: SparkSession, invoices_source: str, rewards_source: str, sink: str, checkpoint: str, trigger: Trigger = None, lag: str = "10 minutes"
) -> list[StreamingQuery]:
    """For every PRIME invoice, whether its card's reward total was published within five minutes.

    An invoice is reported once both topics have passed its five minutes by
    ``lag``, which is how far partitions of a topic may lag behind each other;
    then its state and that of the updates is dropped. Neither topic can run
    ahead of the other. Invoice numbers are remembered for seven days.
    """
    fields = ["InvoiceNumber", "CustomerType", "CustomerCardNo"]
    decoded = invoices.decode_records(read_topic(spark, invoices_source, INVOICES_TOPIC), fields, keep=["arrival", "partition", "offset"])
    first = first_arrivals(decoded, ["InvoiceNumber"], "arrival", ["partition", "offset"], timedelta(days=7), lag)
    updates = changelog.reward_updates(read_topic(spark, rewards_source, REWARDS_TOPIC)).withWatermark("reward_time", lag)
    confirmed = changelog.confirm_rewards(first, updates)
    return [write_files(confirmed, sink, checkpoint, "parquet", trigger=trigger, name="reward_confirmations")]


def reward_confirmations_table(spark: SparkSession, invoices_source: str, rewards_source: str, sink: str) -> DataFrame:
    """After a bounded run of ``reward_confirmations``: what it reported, and how the invoices still waiting stand now."""
    kind = "InvoiceNumber string, CustomerCardNo string, arrival timestamp, reward_time timestamp, status string"
    reported = spark.read.schema(kind).parquet(sink)
    now = changelog.reward_confirmations(topic_table(spark, invoices_source, INVOICES_TOPIC), topic_table(spark, rewards_source, REWARDS_TOPIC))
    return reported.unionByName(now.join(reported.select("InvoiceNumber"), "InvoiceNumber", "left_anti"))


def quarantine_and_validate(
    spark: SparkSession,
    source: str,
    sink: str,
    quarantine: str,
    checkpoint: str,
    trigger: Trigger = None,
) -> list[StreamingQuery]:
    """Route each batch: undecodable records and invalid invoices to quarantine tables, valid records on.

    ``quarantine/undecodable`` holds bad payloads with raw text and reason,
    ``quarantine/invalid`` invoices that break a rule, with their flags, and
    ``sink`` the valid records unchanged. Each output is a batch table
    (``sinks.tables``): read it with ``read_batches``, which sees every
    batch's committed attempt once however often the batch was replayed.
    """
    records = read_topic(spark, source, INVOICES_TOPIC)

    undecodable, invalid, valid = batch_writer(f"{quarantine}/undecodable"), batch_writer(f"{quarantine}/invalid"), batch_writer(sink)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            undecodable(invoices.bad_records(batch), batch_id)
            flagged = invoices.validated_invoices(batch)
            invalid(flagged.filter(~F.col("valid")).drop("valid", "record"), batch_id)
            valid(flagged.filter(F.col("valid")).select("record.*"), batch_id)
        finally:
            batch.unpersist()

    return [start(records.writeStream.foreachBatch(route), checkpoint, trigger=trigger, name="invoice_validation")]


def deduplicate_item_records(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = None,
    within: str = RETENTION,
    topic: str = ITEMS_TOPIC,
) -> list[StreamingQuery]:
    """Line-item records with resent copies (equal key and value bytes) dropped; copies remembered for ``within``.

    Records pass through undecoded, so undecodable payloads are deduplicated
    like the others. The size of each set of copies is a batch report
    (``plans.line_items.deduplicate_item_records``).
    """
    records = read_topic(spark, source, topic)
    once = drop_redeliveries(records, ["key", "value"], within)
    return [write_topic(once.select("key", "value"), sink, topic, checkpoint, trigger=trigger, name="deduplicate_item_records")]


def quarantine_bad_invoices(
    spark: SparkSession, source: str, sink: str, quarantine: str, checkpoint: str, trigger: Trigger = None
) -> list[StreamingQuery]:
    """Route each batch: undecodable records to the quarantine table, every other record on unchanged.

    Both outputs are batch tables (``sinks.tables``), read with
    ``read_batches``: a replayed batch is written again as a new attempt and
    readers see it once.
    """
    records = read_topic(spark, source, INVOICES_TOPIC)

    bad_out, good_out = batch_writer(quarantine), batch_writer(sink)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad_out(invoices.bad_records(batch), batch_id)
            good_out(invoices.good_records(batch), batch_id)
        finally:
            batch.unpersist()

    return [start(records.writeStream.foreachBatch(route), checkpoint, trigger=trigger, name="quarantine_bad_invoices")]


def publish_invoices_json(spark: SparkSession, source: str, sink: str, topic: str = INVOICES_TOPIC) -> None:
    """Batch job: publish a typed invoice table (Parquet) as JSON records keyed by InvoiceNumber.

    At least once: running it again sends every record again.
    """
    publish_table(invoices.invoice_messages(spark.read.parquet(source)), sink, topic)


def publish_line_items_csv(spark: SparkSession, source: str, sink: str, topic: str = "invoice-items-csv") -> None:
    """Batch job: flatten a typed invoice table and publish each line item as a CSV record keyed by invoice."""
    publish_table(line_items.csv_messages(line_items.typed_line_items(spark.read.parquet(source))), sink, topic)


def load_invoices_inferred(spark: SparkSession, source: str, sink: str, quarantine: str | None = None) -> None:
    """Batch job: load the invoices topic into a table whose types are found in the data.

    Values that do not fit go to ``quarantine`` (by default the folder
    ``strays`` below the table's own), with the coordinates of their record.
    """
    table, strays = inferred.infer_invoices(topic_table(spark, source, INVOICES_TOPIC))
    table.write.parquet(f"{sink}/invoices")
    strays.write.parquet(quarantine or f"{sink}/strays")


def republish_missing_items(spark: SparkSession, invoices_source: str, items_topic: str, sink: str | None = None) -> None:
    """Batch job: publish the line items that the invoices topic holds but the line-item topic lost.

    They go back to ``items_topic`` unless ``sink`` names another. What is
    missing is worked out from both topics on every run, so a run after a
    failure sends only what is still missing.
    """
    missing = line_items.missing_line_items(spark, topic_table(spark, invoices_source, INVOICES_TOPIC), topic_table(spark, items_topic, ITEMS_TOPIC))
    publish_table(line_items.line_item_messages(spark, missing), sink or items_topic, ITEMS_TOPIC)


def daily_sales_corrections(spark: SparkSession, source: str, sink: str, through: str | None = None) -> None:
    """Batch job for the end of a day: append the sales reports and corrections that ``sink`` does not hold yet.

    ``through`` is the last UTC date that is over; without it all arrivals
    count. Reports already issued are never written again.
    """
    reports = sales.daily_sales_corrections(topic_table(spark, source, INVOICES_TOPIC))
    if through:
        reports = reports.where(F.col("reported_on") <= F.lit(through).cast("date"))
    if exists(spark, sink):
        last = spark.read.parquet(sink).agg(F.max("reported_on")).first()[0]
        reports = reports.where(F.col("reported_on") > F.lit(last)) if last else reports
    reports.write.mode("append").parquet(sink)


# Reports over the invoices topic whose plans are valid streaming aggregations:
# their running results are the same for any split of the input into batches.
RUNNING_REPORTS = {
    "sales_totals": sales.sales_totals,
    "customer_type_counts": sales.customer_type_counts,
    "store_sales": sales.store_sales,
    "approx_distinct_cards_by_store": sales.approx_distinct_cards_by_store,
    "tumbling_store_sales": sales.tumbling_store_sales,
    "sliding_store_sales": sales.store_panes,
}
# What is made of a running result before each snapshot.
FINISHING = {"sliding_store_sales": sales.windows_of_panes}

# The same over a stream of text lines.
RUNNING_TEXT_REPORTS = {
    "text_file_stats": text.text_file_stats,
    "distinct_words_approx": text.distinct_words_approx,
    "frequent_words_approx": text.frequent_words,
}


def running_report(
    spark: SparkSession,
    report: str,
    source: str,
    sink: str,
    checkpoint: str,
    trigger: Trigger = None,
    max_per_trigger: int | None = None,
    lines_format: str | None = None,
) -> list[StreamingQuery]:
    """Keep one of ``RUNNING_REPORTS`` (invoices topic) or ``RUNNING_TEXT_REPORTS`` (text lines) up to date as a snapshot table.

    Each batch folds its records into the running state (one row per key; the
    distinct-card estimate keeps one fixed-size sketch per store) and replaces
    the snapshot with the complete result.
    """
    if report in RUNNING_TEXT_REPORTS:
        result = RUNNING_TEXT_REPORTS[report](read_lines(spark, source, max_files=max_per_trigger, fmt=lines_format))
    elif report in RUNNING_REPORTS:
        result = RUNNING_REPORTS[report](read_topic(spark, source, INVOICES_TOPIC, max_per_trigger=max_per_trigger))
    else:
        raise ValueError(f"unknown running report {report!r}; choose from {sorted(RUNNING_REPORTS) + sorted(RUNNING_TEXT_REPORTS)}")
    return [write_snapshot(result, sink, checkpoint, trigger=trigger, name=f"running_{report}", finish=FINISHING.get(report))]


JOBS = {
    "word-count": word_count,
    "flatten-invoice-files": flatten_invoice_files,
    "flatten-invoice-records": flatten_invoice_records,
    "loyalty-notifications": loyalty_notifications,
    "publish-line-items-avro": publish_line_items_avro,
    "customer-rewards": customer_rewards,
    "rewards-snapshot": rewards_snapshot,
    "rewards-upsert": rewards_upsert,
    "deduplicate-invoices": deduplicate_invoices,
    "loyalty-notifications-once": loyalty_notifications_once,
    "customer-rewards-deduplicated": customer_rewards_deduplicated,
    "incremental-line-item-load": incremental_line_item_load,
    "land-invoices-table": land_invoices_table,
    "low-latency-notifications": low_latency_notifications,
    "late-aware-store-sales": late_aware_store_sales,
    "card-activity-spells": card_activity_spells,
    "deduplicate-item-records": deduplicate_item_records,
    "land-first-deliveries": land_first_deliveries,
    "silent-terminals": silent_terminals,
    "loyalty-digest": loyalty_digest,
}

BATCH_JOBS = {
    "publish-invoices-json": publish_invoices_json,
    "publish-line-items-csv": publish_line_items_csv,
    "load-invoices-inferred": load_invoices_inferred,
    "daily-sales-corrections": daily_sales_corrections,
    "republish-missing-items": republish_missing_items,
}


def main(argv: list[str] | None = None) -> int:
    """Run one job until its queries end (or forever for continuing triggers)."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    two_sided = ["invoice-fan-out", "rewards-from-invoices", "join-invoices-rewards", "reward-confirmations", "invoice-validation", "quarantine-bad-invoices", "running-report", "publish-line-items-once"]
    parser.add_argument("job", choices=sorted(JOBS) + sorted(BATCH_JOBS) + two_sided)
    parser.add_argument("--source", required=True, help="input folder, file or kafka://servers")
    parser.add_argument("--sink", required=True, help="output folder or kafka://servers")
    parser.add_argument("--checkpoint", help="checkpoint folder shared by the cluster (streaming jobs)")
    parser.add_argument("--second-source", help="the reward topic for join-invoices-rewards and reward-confirmations")
    parser.add_argument(
        "--second-sink",
        help=(
            "line-item sink for invoice-fan-out, item topic for rewards-from-invoices, "
            "table of published invoices for publish-line-items-once, quarantine for "
            "invoice-validation, quarantine-bad-invoices and customer-rewards"
        ),
    )
    parser.add_argument("--report", choices=sorted(RUNNING_REPORTS) + sorted(RUNNING_TEXT_REPORTS), help="the report kept by running-report")
    parser.add_argument("--trigger", default=None, help="available_now, once, an interval such as '1 minute', or none")
    parser.add_argument("--state-partitions", type=int, help="state partitions of a new stateful job (fixed by its checkpoint)")
    args = parser.parse_args(argv)

    from tillflow.session import build_session

    spark = build_session(f"tillflow-{args.job}")
    if args.job in BATCH_JOBS:
        BATCH_JOBS[args.job](spark, args.source, args.sink)
        return 0
    if not args.checkpoint:
        parser.error("streaming jobs need --checkpoint")
    trigger = None if args.trigger in (None, "none", "default") else args.trigger
    kw = {} if args.trigger is None else {"trigger": trigger}
    with state_width(spark, args.state_partitions):
        queries = _start_named(args, spark, kw)
    supervise(queries)
    return 0


def _start_named(args: argparse.Namespace, spark: SparkSession, kw: dict) -> list[StreamingQuery]:
    if args.job == "invoice-fan-out":
        queries = invoice_fan_out(spark, args.source, args.sink, args.second_sink, args.checkpoint, **kw)
    elif args.job == "rewards-from-invoices":
        queries = rewards_from_invoices(spark, args.source, args.second_sink, args.sink, args.checkpoint, **kw)
    elif args.job == "publish-line-items-once":
        queries = publish_line_items_once(spark, args.source, args.sink, args.second_sink, args.checkpoint, **kw)
    elif args.job == "join-invoices-rewards":
        queries = join_invoices_rewards(spark, args.source, args.second_source, args.sink, args.checkpoint, **kw)
    elif args.job == "reward-confirmations":
        queries = reward_confirmations(spark, args.source, args.second_source, args.sink, args.checkpoint, **kw)
    elif args.job == "invoice-validation":
        queries = quarantine_and_validate(spark, args.source, args.sink, args.second_sink, args.checkpoint, **kw)
    elif args.job == "running-report":
        queries = running_report(spark, args.report, args.source, args.sink, args.checkpoint, **kw)
    elif args.job == "quarantine-bad-invoices":
        queries = quarantine_bad_invoices(spark, args.source, args.sink, args.second_sink, args.checkpoint, **kw)
    elif args.job == "customer-rewards":
        queries = customer_rewards(spark, args.source, args.sink, args.checkpoint, quarantine=args.second_sink, **kw)
    elif args.job in ("incremental-line-item-load", "low-latency-notifications"):
        queries = JOBS[args.job](spark, args.source, args.sink, args.checkpoint)
    else:
        queries = JOBS[args.job](spark, args.source, args.sink, args.checkpoint, **kw)
    return queries


if __name__ == "__main__":
    sys.exit(main())
