"""Count tokens exactly, and answer totals, quantiles and truncated totals for every context limit.

Documents are aggregated by encoded length first. Everything else follows
from the histogram and its suffix sums, without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.lineage import cut
from tillflow.llm.vocabulary import SPLIT, read_ranks, tokenizer_file

# Lengths are summed in stretches of so many, so that no task has them all.
STRETCH = 1024


def token_counts(docs: DataFrame, text: str = "text", ranks_path: str | None = None) -> DataFrame:
    """The number of tokens (``length``) of every whole text; 0 for null and empty ones."""
    ranks = read_ranks(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            sizes = [len(coder.encode_to_numpy(value.as_py() or "", disallowed_special=())) for value in batch.column(0)]
            yield pa.record_batch([pa.array(sizes, pa.int64())], names=["length"])

    return docs.select(text).mapInArrow(count, "length long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, taken as a context limit.

    ``documents`` have this length and ``longer`` are beyond it;
    ``tokens`` are those of the documents that fit whole, ``kept_tokens``
    what remains if longer documents are cut at the limit; ``share`` of all
    documents fit, so the first row with a share of q or more has the
    q-quantile of the lengths. A limit between two rows keeps the lower row's
    ``kept_tokens`` plus ``longer`` for each token above it.
    """
    histogram = lengths.groupBy("length").agg(F.count("*").alias("documents")).withColumn("stretch", F.floor(F.col("length") / STRETCH))
    histogram = cut(histogram)  # read twice below
    totals = histogram.groupBy("stretch").agg(F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("length")).alias("t"))
    beyond = Window.orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "stretch",
        *[F.coalesce(F.sum(c).over(beyond), F.lit(0)).alias(f"{c}_beyond") for c in ("n", "t")],
        *[F.sum(c).over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(f"{c}_all") for c in ("n", "t")],
    )
    after = Window.partitionBy("stretch").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(after), F.lit(0))
    longer_tokens = F.coalesce(F.sum(F.col("documents") * F.col("length")).over(after), F.lit(0))
    sums = histogram.withColumns({"longer": longer, "longer_tokens": longer_tokens}).join(totals, "stretch")
    longer, longer_tokens = F.col("longer") + F.col("n_beyond"), F.col("longer_tokens") + F.col("t_beyond")
    return sums.select(
        "length",
        "documents",
        longer.alias("longer"),
        (F.col("t_all") - longer_tokens).alias("tokens"),
        (F.col("t_all") - longer_tokens + longer * F.col("length")).alias("kept_tokens"),
        (1 - longer / F.col("n_all")).alias("share"),
    )


CONTEXT_LIMITS_SQL = """
SELECT a.length, a.documents,
       CAST(coalesce(sum(b.documents) FILTER (b.length > a.length), 0) AS BIGINT) AS longer,
       CAST(coalesce(sum(b.documents * b.length) FILTER (b.length <= a.length), 0) AS BIGINT) AS tokens,
       CAST(sum(b.documents * least(a.length, b.length)) AS BIGINT) AS kept_tokens,
       1 - coalesce(sum(b.documents) FILTER (b.length > a.length), 0) / sum(b.documents) AS share
FROM (SELECT length, count(*) AS documents FROM lengths GROUP BY length) a,
     (SELECT length, count(*) AS documents FROM lengths GROUP BY length) b
GROUP BY a.length, a.documents
"""
