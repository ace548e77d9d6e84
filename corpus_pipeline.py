"""Prepare a document corpus for language-model training, from raw rows to packed sequences.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables, and returns a DataFrame; all but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.language import fit_languages, language_of
from tillflow.llm.lineage import cut
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.packing import pack, token_pieces
from tillflow.llm.quality_rules import fit_rules, judge
from tillflow.llm.repeated_lines import without_repeated_lines
from tillflow.llm.statistics import text_counts
from tillflow.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is told with enough certainty; those without a letter or text go."""
    told = language_of(F.col("text"), fit_languages(docs))
    return docs.withColumn("__told", told).where("__told.accepted").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, whose threshold the labelled documents set."""
    counted = cut(docs.select("doc_id", text_counts(F.col("text")).alias("counts")))
    model = fit_rules(counted, spark.read.parquet(f"{folder}/labels.parquet"))
    # Columns of the documents may have the names that the rules add, so they travel in one of their own.
    packed = docs.select(F.struct(*docs.columns).alias("doc"), text_counts(F.col("text")).alias("counts"))
    return judge(packed, model).where("kept").select("doc.*")


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have; those of which nothing is left go."""
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("rest")
    left = without_repeated_lines(docs.select("doc_id", "text", rest)).where("removed_runs is null or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    size = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select("doc_id", "text", "rest.*").withColumn("n_chars", size).select(*docs.columns)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows are compared and not ids: different texts under one id, or without
    one, stay unless they are near duplicates. Rows without an id come last.
    """
    rows = cut(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))
    groups = near_duplicates(rows.select("row", "doc.text"), "row").select("row", "component_id")
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    first = rows.join(groups, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's pieces in sequences of 1024 tokens."""
    return pack(token_pieces(docs))


STAGES = [
    ("language", known_language),
    ("quality rules", good_quality),
    ("repeated lines", fresh_lines),
    ("near duplicates", first_of_near_duplicates),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``; each stage's rows are written and read again."""
    out = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
