"""Text lines: word counts, per-file statistics and an approximate distinct-word count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.sketches import distinct_estimate
from tillflow.functions.text import piece_count, split_words
from tillflow.operators.rowwise import flat_map


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per word piece of each line (see ``split_words``)."""
    return flat_map(lines, split_words(F.col(column)), "word", keep=[])


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count of every distinct word; on a stream a running, all-time count.

    Partial counts are combined per partition before the shuffle, so very
    frequent words cost one row per partition.
    """
    return words(lines, column).groupBy("word").count()


def text_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, empty lines, word pieces and the longest line in code points."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value") == "", F.lit(1))).alias("empty_lines"),
        F.sum(piece_count(F.col("value"))).cast("bigint").alias("pieces"),
        F.max(F.length("value")).cast("int").alias("longest_line"),
    )


def distinct_words_approx(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """Total word pieces, exact, and a HyperLogLog sketch estimate of distinct pieces, in bounded memory.

    One sketch of at most 2^``lg_k`` registers per task, merged at the end;
    the relative standard error at the default size is about 0.4%.
    """
    return words(lines).agg(
        F.count(F.lit(1)).alias("pieces"),
        distinct_estimate("word", lg_k).alias("est_words"),
    )


def frequent_words(lines: DataFrame, share: float = 0.0009, tracked: int = 1 << 16) -> DataFrame:
    """The words that make up ``share`` of all words or more by estimate: word, est_count, total_words.

    One frequent-items sketch per task holds at most ``tracked`` words, and
    sketches are merged, so memory stays the same however many words there
    are. With N words in all, an estimate is at most 3.5 N / ``tracked`` off
    (0.006% of N); every word whose true share is that much above ``share`` is
    found, and none that is as much below.
    """
    top = F.expr(f"approx_top_k(word, {int(1.1 / share)}, {tracked})")
    found = words(lines).agg(F.count(F.lit(1)).alias("total_words"), top.alias("top"))
    found = found.select(F.explode("top").alias("top"), "total_words").select(F.col("top.item").alias("word"), F.col("top.count").alias("est_count"), "total_words")
    return found.where(F.col("est_count") >= share * F.col("total_words"))


# DuckDB statements stating what the text queries return.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines) GROUP BY word
"""

TEXT_FILE_STATS_SQL = """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE value = '') AS empty_lines,
    CAST(sum(length(value) - length(replace(value, ' ', '')) + 1) AS BIGINT) AS pieces,
    CAST(max(length(value)) AS INTEGER) AS longest_line
FROM text_lines GROUP BY file_name
"""
