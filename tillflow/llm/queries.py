"""Corpus jobs over a folder of tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.byte_pairs import encode_texts
from tillflow.llm.language import fit_languages, language_of
from tillflow.llm.lineage import cut
from tillflow.llm.mixing import mix_sources
from tillflow.llm.near_duplicates import near_duplicates
from tillflow.llm.near_vectors import near_vectors
from tillflow.llm.packing import pack, token_pieces
from tillflow.llm.quality_rules import fit_rules, judge
from tillflow.llm.quality_score import fit_score, quality_score
from tillflow.llm.ranked_search import ranked_search
from tillflow.llm.repeated_lines import without_repeated_lines
from tillflow.llm.statistics import text_counts
from tillflow.llm.token_lengths import context_limits, token_counts
from tillflow.llm.url_rules import judge_urls
from tillflow.llm.vector_codes import compress


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """A document's fold, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    counted = cut(read(spark, folder, "documents").select("doc_id", text_counts(F.col("text")).alias("counts")))
    judged = judge(counted, fit_rules(counted, read(spark, folder, "labels")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"counts.{c}" for c in counts], "base_failed", "kept", "anomaly")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, learnt without the fifth of documents held out."""
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    counted = cut(read(spark, folder, "documents").select("doc_id", text_counts(F.col("text")).alias("counts")))
    model = fit_score(counted, read(spark, folder, "labels").where(~held_out))
    scored = counted.select("doc_id", held_out.alias("held_out"), quality_score(F.col("counts"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt without the quarter of documents held out."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("told"))
    return told.select("doc_id", "held_out", "told.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates and how many documents it is linked with."""
    return near_duplicates(read(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the runs of lines that earlier ones have."""
    return without_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "removed_runs")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack(token_pieces(read(spark, folder, "documents")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's encoding."""
    return encode_texts(read(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules allow."""
    return judge_urls(read(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that nearly coincide."""
    return near_vectors(read(spark, folder, "embeddings"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens fit every context limit."""
    return context_limits(token_counts(read(spark, folder, "documents")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix uses, and what its source is asked for."""
    mix = mix_sources(read(spark, folder, "documents"))
    return mix.where("copy = 0").select("doc_id", "size", "source_size", "target", "taken", "position")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    return ranked_search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as 16 codebook indexes, with the error that this costs."""
    return compress(read(spark, folder, "embeddings"))
