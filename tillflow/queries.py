"""Ready-made reports and jobs over a folder of tables, one function per query.

Each function takes a session and the folder holding the tables as
``<name>.parquet`` (``invoice_records``, ``invoice_files``, ``invoices``,
``item_records``, ``reward_records``, ``text_lines``) and returns a DataFrame.
Topic tables carry Kafka's record columns, so the same plans run on a live
``readStream.format("kafka")`` source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.flatten import flatten_items
from tillflow.plans import baskets, changelog, invoices, payload_fields, reconciliation, rewards, sales, text, topic_health
from tillflow.session import new_run_dir
from tillflow.sources.topics import create_topic, topic_table
from tillflow.streaming import jobs
from tillflow.streaming.runner import state_width, supervise


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(_path(tables_dir, name))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "invoice_records")


def _run(spark: SparkSession, start_job) -> None:
    """Start a job with as many state partitions as the session has task slots, and wait for it."""
    with state_width(spark, spark.sparkContext.defaultParallelism):
        queries = start_job()
    supervise(queries)


# Decoding and record hygiene ------------------------------------------------


def decode_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice record decoded into typed header columns with its coordinates.

    Columns: partition int, offset bigint, arrival timestamp, InvoiceNumber string, CreatedTime
    bigint, StoreID string, PosID string, CashierID string, CustomerType string, CustomerCardNo
    string, TotalAmount double, NumberOfItems int, PaymentMethod string, CGST double, SGST
    double, CESS double, DeliveryType string, City string, State string, PinCode string,
    item_count int.
    """
    return invoices.decode_invoices(_records(spark, tables_dir))


def quarantine_bad_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice records whose payload cannot be decoded at all, with raw text and reason.

    Columns: partition int, offset bigint, arrival timestamp, raw string, reason string.
    """
    return invoices.bad_records(_records(spark, tables_dir))


def invoice_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable invoice record with one flag per broken invoice rule.

    Columns: partition int, offset bigint, InvoiceNumber string, total_mismatch boolean,
    count_mismatch boolean, tax_mismatch boolean, bad_type boolean, no_card boolean, no_address
    boolean, no_items boolean, valid boolean.
    """
    return invoices.validate_invoices(_records(spark, tables_dir))


def deduplicate_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice number: its first delivery.

    Columns: InvoiceNumber string, partition int, offset bigint, arrival timestamp, CreatedTime
    bigint, StoreID string, CustomerType string, CustomerCardNo string, TotalAmount double.
    """
    return invoices.deduplicate_invoices(_records(spark, tables_dir))


def topic_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoices topic as text keys and values with coordinates.

    Columns: key string, value string, topic string, partition int, offset bigint, timestamp
    timestamp.
    """
    return topic_health.topic_as_text(_records(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices delivered more than once.

    Columns: InvoiceNumber string, deliveries bigint, first_arrival timestamp, last_arrival
    timestamp, partitions bigint, distinct_payloads bigint.
    """
    return topic_health.duplicate_delivery_report(_records(spark, tables_dir))


def ingest_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets, gaps, undecodable and late records per topic partition.

    Columns: partition int, records bigint, first_offset bigint, last_offset bigint, gaps
    bigint, undecodable bigint, late bigint, max_lag_ms bigint.
    """
    return topic_health.ingest_lag_by_partition(_records(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and JSON types that invoice payloads really hold, against the declared schema.

    Columns: path string, json_type string, records bigint, first_seen timestamp, last_seen
    timestamp, status string.
    """
    return payload_fields.payload_schema_drift(_records(spark, tables_dir))


def store_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals and lag percentiles per store and day, for sizing watermark delays.

    Columns: StoreID string, day date, records bigint, late_records bigint, late_share double,
    p50_lag_ms bigint, p90_lag_ms bigint, max_lag_ms bigint.
    """
    return topic_health.store_late_arrivals(_records(spark, tables_dir))


def load_invoices_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The values that the load without a declared schema set aside, since they do not fit their field's type.

    Columns: partition int, offset bigint, path string, position int, json_type string,
    found_type string, value string.
    """
    run = new_run_dir(spark, "inferred-invoices")
    jobs.load_invoices_inferred(spark, _path(tables_dir, "invoice_records"), run)
    return spark.read.parquet(f"{run}/strays")


def land_invoices_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing job run over the invoices topic; returns the day-partitioned table it wrote.

    Columns: partition int, offset bigint, arrival timestamp, InvoiceNumber string, CreatedTime
    bigint, StoreID string, PosID string, CashierID string, CustomerType string, CustomerCardNo
    string, TotalAmount double, NumberOfItems int, PaymentMethod string, CGST double, SGST
    double, CESS double, DeliveryType string, DeliveryAddress struct, InvoiceLineItems array,
    raw string, day date.
    """
    run = new_run_dir(spark, "land-invoices")
    _run(
        spark,
        lambda: jobs.land_invoices_table(spark, _path(tables_dir, "invoice_records"), f"{run}/table", f"{run}/checkpoint", trigger="available_now"),
    )
    return spark.read.parquet(f"{run}/table")


# Flattening -----------------------------------------------------------------


def flatten_typed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed invoice table flattened to 15-column line items.

    Columns: InvoiceNumber string, CreatedTime bigint, StoreID string, PosID string,
    CustomerType string, PaymentMethod string, DeliveryType string, City string, State string,
    PinCode string, ItemCode string, ItemDescription string, ItemPrice double, ItemQty int,
    TotalValue double.
    """
    return flatten_items(table(spark, tables_dir, "invoices"), "files")


def flatten_invoice_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice records decoded and flattened to 14-column line items.

    Columns: InvoiceNumber string, CreatedTime bigint, PosID string, CustomerType string,
    PaymentMethod string, DeliveryType string, City string, State string, PinCode string,
    ItemCode string, ItemDescription string, ItemPrice double, ItemQty int, TotalValue double.
    """
    return rewards.invoice_line_items(_records(spark, tables_dir), "records")


def incremental_line_item_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two scheduled runs of the incremental load (the second finds nothing new); returns the table.

    Columns: InvoiceNumber string, CreatedTime bigint, PosID string, CustomerType string,
    PaymentMethod string, DeliveryType string, City string, State string, PinCode string,
    ItemCode string, ItemDescription string, ItemPrice double, ItemQty int, TotalValue double.
    """
    run = new_run_dir(spark, "incremental-load")
    for _ in range(2):
        _run(spark, lambda: jobs.incremental_line_item_load(spark, _path(tables_dir, "invoice_records"), f"{run}/table", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/table")


# Notifications --------------------------------------------------------------


def loyalty_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loyalty notification per invoice record.

    Columns: key string, value string.
    """
    return rewards.notifications_from_records(_records(spark, tables_dir))


def low_latency_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty notifications with the source partition and offset of each record.

    Columns: partition int, offset bigint, key string, value string.
    """
    return rewards.notifications_from_records(_records(spark, tables_dir), keep=["partition", "offset"])


def loyalty_notifications_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loyalty notification per invoice number.

    Columns: key string, value string.
    """
    return rewards.notifications_once(_records(spark, tables_dir))


def invoice_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both outputs of the fan-out job, tagged by output name.

    Columns: output string, key string, value string.
    """
    outputs = rewards.fan_out_outputs(invoices.decode_records(_records(spark, tables_dir), keep=[]))
    return outputs["notifications"].select(F.lit("notifications").alias("output"), "key", "value").unionByName(
        outputs["line_items"].select(F.lit("line_items").alias("output"), "key", "value")
    )


def silent_terminals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts of the silent-terminal job run over the invoices topic.

    Columns: StoreID string, PosID string, last_arrival timestamp, alert_at timestamp, records bigint.
    """
    run = new_run_dir(spark, "silent-terminals")
    records = _path(tables_dir, "invoice_records")
    _run(spark, lambda: jobs.silent_terminals(spark, records, f"{run}/alerts", f"{run}/checkpoint", trigger="available_now", lag="0 seconds"))
    return spark.read.schema("StoreID string, PosID string, last_arrival timestamp, alert_at timestamp, records long").parquet(f"{run}/alerts")


def loyalty_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The digest job run over the invoices topic: digests sent to the notifications topic, and those still open.

    Columns: CustomerCardNo string, opened_at timestamp, due_at timestamp, invoices bigint,
    TotalAmount double, EarnedLoyaltyPoints double.
    """
    run = new_run_dir(spark, "loyalty-digest")
    create_topic(spark, f"{run}/notifications")
    _run(
        spark,
        lambda: jobs.loyalty_digest(spark, _path(tables_dir, "invoice_records"), f"{run}/notifications", f"{run}/checkpoint", trigger="available_now"),
    )
    return jobs.loyalty_digest_table(spark, f"{run}/notifications", f"{run}/checkpoint")


# Line items as Avro and CSV -------------------------------------------------


def publish_invoices_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed invoice table as keyed JSON records.

    Columns: key string, value string.
    """
    return invoices.invoice_messages(table(spark, tables_dir, "invoices")).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# Rewards --------------------------------------------------------------------


def customer_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward totals per PRIME card from the Avro line-item topic.

    Columns: CustomerCardNo string, TotalPurchase double, AggregatedRewards bigint.
    """
    return rewards.customer_rewards(spark, table(spark, tables_dir, "item_records"))


def customer_rewards_from_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward totals per PRIME card from the invoices topic, every delivery counted.

    Columns: CustomerCardNo string, TotalPurchase double, AggregatedRewards bigint.
    """
    return rewards.customer_rewards_from_invoices(_records(spark, tables_dir))


def customer_rewards_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reward totals per PRIME card with each invoice counted once.

    Columns: CustomerCardNo string, TotalPurchase double, AggregatedRewards bigint.
    """
    return rewards.customer_rewards_deduplicated(_records(spark, tables_dir))


def loyalty_points_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promised against granted points per PRIME card.

    Columns: CustomerCardNo string, notified_points double, reward_points bigint, gap double.
    """
    return sales.loyalty_points_comparison(_records(spark, tables_dir))


def decode_reward_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer-rewards changelog decoded.

    Columns: partition int, offset bigint, updated_at timestamp, CustomerCardNo string,
    TotalPurchase double, AggregatedRewards bigint.
    """
    return changelog.decode_reward_records(table(spark, tables_dir, "reward_records"))


def latest_rewards_from_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current totals per card rebuilt from the changelog.

    Columns: CustomerCardNo string, TotalPurchase double, AggregatedRewards bigint, updated_at
    timestamp, updates bigint.
    """
    return changelog.latest_rewards(table(spark, tables_dir, "reward_records"))


def balance_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice with its card's reward balance on arrival.

    Columns: InvoiceNumber string, CustomerCardNo string, arrival timestamp, TotalPurchase double,
    AggregatedRewards bigint, updated_at timestamp.
    """
    return changelog.balance_at_purchase(table(spark, tables_dir, "linked_invoice_records"), table(spark, tables_dir, "linked_reward_records"))


def reward_confirmations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confirmation job run over the linked topics: PRIME invoices with or without a reward total in time.

    Columns: InvoiceNumber string, CustomerCardNo string, arrival timestamp, reward_time timestamp,
    status string.
    """
    run = new_run_dir(spark, "reward-confirmations")
    topics = [_path(tables_dir, "linked_invoice_records"), _path(tables_dir, "linked_reward_records")]
    _run(spark, lambda: jobs.reward_confirmations(spark, *topics, f"{run}/reports", f"{run}/checkpoint", trigger="available_now"))
    return jobs.reward_confirmations_table(spark, *topics, f"{run}/reports")


def reward_changelog_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates, replays and decreases per card in the changelog.

    Columns: CustomerCardNo string, updates bigint, replays bigint, decreases bigint,
    first_update timestamp, last_update timestamp.
    """
    return changelog.changelog_audit(table(spark, tables_dir, "reward_records"))


# Sales reports --------------------------------------------------------------


def daily_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per store.

    Columns: day date, StoreID string, invoices bigint, amount double, items bigint, customers
    bigint, avg_basket double.
    """
    return sales.daily_store_sales(_records(spark, tables_dir))


def daily_sales_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily sales reports and their corrections, as the reporting job appends them.

    Columns: StoreID string, day date, reported_on date, version int, new_invoices bigint,
    invoices bigint, amount double.
    """
    run = new_run_dir(spark, "sales-corrections")
    jobs.daily_sales_corrections(spark, _path(tables_dir, "invoice_records"), run)
    return spark.read.parquet(run)


def cashier_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per store and cashier.

    Columns: day date, StoreID string, CashierID string, invoices bigint, amount double,
    first_sale timestamp, last_sale timestamp.
    """
    return sales.cashier_daily_sales(_records(spark, tables_dir))


def city_delivery_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-delivery sales per state and city.

    Columns: State string, City string, deliveries bigint, amount double, pin_codes bigint,
    customers bigint.
    """
    return sales.city_delivery_sales(_records(spark, tables_dir))


def payment_mix_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment method mix per store.

    Columns: StoreID string, PaymentMethod string, invoices bigint, amount double, share double.
    """
    return sales.payment_mix_by_store(_records(spark, tables_dir))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by weekday and hour.

    Columns: weekday int, hour int, invoices bigint, amount double, avg_items double.
    """
    return sales.hourly_sales_profile(_records(spark, tables_dir))


def pos_terminal_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per point-of-sale terminal.

    Columns: StoreID string, PosID string, invoices bigint, amount double, first_sale timestamp,
    last_sale timestamp, active_days bigint, cashiers bigint.
    """
    return sales.pos_terminal_activity(_records(spark, tables_dir))


def prime_nonprime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales by customer class.

    Columns: day date, customer_class string, invoices bigint, amount double, customers bigint.
    """
    return sales.prime_nonprime_daily(_records(spark, tables_dir))


def tax_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily tax summary.

    Columns: day date, invoices bigint, amount double, cgst double, sgst double, cess double,
    card_share double.
    """
    return sales.tax_summary_daily(_records(spark, tables_dir))


def new_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, new and returning cards per day.

    Columns: day date, active_cards bigint, new_cards bigint, returning_cards bigint.
    """
    return sales.new_customers_daily(_records(spark, tables_dir))


def card_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase summary per loyalty card.

    Columns: CustomerCardNo string, invoices bigint, amount double, first_purchase timestamp,
    last_purchase timestamp, stores bigint, prime_invoices bigint.
    """
    return sales.card_purchase_summary(_records(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices by number of line items.

    Columns: item_count int, invoices bigint, amount double, share double.
    """
    return sales.basket_size_distribution(_records(spark, tables_dir))


def item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per item code.

    Columns: ItemCode string, lines bigint, quantity bigint, revenue double, invoices bigint,
    returned_lines bigint.
    """
    return sales.item_sales(_records(spark, tables_dir))


def returns_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned line items per store.

    Columns: StoreID string, return_lines bigint, return_value double, return_invoices bigint,
    return_share double.
    """
    return sales.returns_by_store(_records(spark, tables_dir))


def sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice stream folded into one row.

    Columns: records bigint, invoices bigint, amount double, max_amount double, first_created
    bigint, last_created bigint, items bigint.
    """
    return sales.sales_totals(_records(spark, tables_dir))


def customer_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each raw customer type.

    Columns: CustomerType string, count bigint.
    """
    return sales.customer_type_counts(_records(spark, tables_dir))


def store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sales per store.

    Columns: StoreID string, invoices bigint, amount double, items bigint, home_deliveries
    bigint.
    """
    return sales.store_sales(_records(spark, tables_dir))


def tumbling_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store sales in 15-minute tumbling windows.

    Columns: window_start timestamp, window_end timestamp, StoreID string, invoices bigint,
    amount double.
    """
    return sales.tumbling_store_sales(_records(spark, tables_dir))


def late_aware_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late-aware window job run over the invoices topic; returns the closed windows it appended.

    Columns: window_start timestamp, window_end timestamp, StoreID string, invoices bigint,
    amount double.
    """
    run = new_run_dir(spark, "late-aware-sales")
    _run(
        spark,
        lambda: jobs.late_aware_store_sales(spark, _path(tables_dir, "invoice_records"), f"{run}/windows", f"{run}/checkpoint", trigger="available_now"),
    )
    return spark.read.parquet(f"{run}/windows")


def sliding_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store sales in one-hour windows sliding every 15 minutes.

    Columns: window_start timestamp, window_end timestamp, StoreID string, invoices bigint,
    amount double.
    """
    return sales.sliding_store_sales(_records(spark, tables_dir))


def approx_distinct_cards_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cards per store.

    Columns: StoreID string, invoices bigint, est_customers double.
    """
    return sales.approx_distinct_cards_by_store(_records(spark, tables_dir))


def approx_basket_percentiles_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate basket percentiles per store.

    Columns: StoreID string, invoices bigint, p50 double, p90 double, p99 double.
    """
    return sales.approx_basket_percentiles_by_store(_records(spark, tables_dir))


def card_activity_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-card activity spells of deduplicated invoices.

    Columns: CustomerCardNo string, spell_start timestamp, spell_end timestamp, invoices bigint,
    amount double.
    """
    return sales.card_activity_spells(_records(spark, tables_dir))


def streamed_card_activity_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spells job run over the invoices topic: the spells it closed and those open when the input ends.

    Columns: CustomerCardNo string, spell_start timestamp, spell_end timestamp, invoices bigint,
    amount double.
    """
    run = new_run_dir(spark, "spells")
    _run(
        spark,
        lambda: jobs.card_activity_spells(spark, _path(tables_dir, "invoice_records"), f"{run}/closed", f"{run}/checkpoint", trigger="available_now"),
    )
    return jobs.card_activity_spells_table(spark, f"{run}/closed", f"{run}/checkpoint")


def join_invoices_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices paired with reward updates arriving within five minutes after them.

    Columns: invoice_partition int, invoice_offset bigint, InvoiceNumber string, CustomerCardNo
    string, invoice_arrival timestamp, TotalAmount double, reward_partition int, reward_offset
    bigint, reward_time timestamp, TotalPurchase double, AggregatedRewards bigint.
    """
    return sales.join_invoices_rewards(_records(spark, tables_dir), table(spark, tables_dir, "reward_records"))


# Text -----------------------------------------------------------------------


def text_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text file statistics.

    Columns: file_name string, lines bigint, empty_lines bigint, pieces bigint, longest_line
    int.
    """
    return text.text_file_stats(table(spark, tables_dir, "text_lines"))


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent words of the text stream, counted in bounded memory.

    Columns: word string, est_count bigint, total_words bigint.
    """
    return text.frequent_words(table(spark, tables_dir, "text_lines"))


def distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pieces and an estimate of distinct words.

    Columns: pieces bigint, est_words double.
    """
    return text.distinct_words_approx(table(spark, tables_dir, "text_lines"))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of items that share an invoice, with how often and how strongly they go together.

    Columns: item_a string, item_b string, together bigint, invoices_a bigint, invoices_b bigint,
    lift double.
    """
    return baskets.items_bought_together(_records(spark, tables_dir))


def reward_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published reward totals per card against totals recomputed from the line items behind them.

    Columns: CustomerCardNo string, published_purchase double, published_points bigint,
    recomputed_purchase double, recomputed_points bigint, resent_lines bigint, status string.
    """
    return reconciliation.reward_drift(spark, table(spark, tables_dir, "linked_item_records"), table(spark, tables_dir, "linked_reward_records"))
