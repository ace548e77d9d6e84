"""Reject documents by fixed rules and by an isolation forest over what the rules measure.

Each tree looks at one statistic, and each statistic has its own threshold: a
text that is odd in one way only would pass as average in the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.isolation import anomaly, fit_forest
from tillflow.llm.samples import bounded_sample
from tillflow.llm.statistics import COUNTS, struct_counts

LEAST_WORDS = 50
REPEATED_PERCENT = 50
FOREST_ROWS = 20_000
TREES = 100  # for each statistic
# Small parts keep groups of similar junk from hiding each other.
ROWS_PER_TREE = 16
GOOD_LOSS = 0.003
BINS = 1000
STATISTICS = 5
# Words that a rate is thinned by, so that one repeat in a short text weighs little.
THIN_WORDS = 20
THIN_WORD_CHARS = 5


@dataclass
class RuleModel:
    """The trees of each statistic, and the highest score that each lets pass."""

    forests: list[list[np.ndarray]] = field(default_factory=list)
    limits: np.ndarray = field(default_factory=lambda: np.ones(STATISTICS))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Every statistic's anomaly, one row for each row of ``counts``."""
        values = rule_statistics(counts)
        return np.stack([anomaly(values[:, [k]], forest, ROWS_PER_TREE) for k, forest in enumerate(self.forests)], 1)


def rule_statistics(counts: np.ndarray) -> np.ndarray:
    """Mean word length, and the shares of marked words, duplicate lines, repeated words and digits."""
    c = dict(zip(COUNTS, counts.T.astype(float), strict=True))
    n, chars = c["n_words"] + THIN_WORDS, c["word_chars"] + THIN_WORDS * THIN_WORD_CHARS
    marks = np.minimum(c["n_symbols"] + c["n_exclaims"], c["n_words"])
    return np.stack([chars / n, marks / n, c["n_dup_lines"] / (c["n_lines"] + THIN_WORDS), c["n_repeat_words"] / n, c["n_digits"] / chars], 1)


def fit_rules(counted: DataFrame, labels: DataFrame, id: str = "doc_id", good_loss: float = GOOD_LOSS) -> RuleModel:
    """Grow the forest on a sample of at most ``FOREST_ROWS`` rows and set its thresholds by all labelled rows.

    ``counted`` has the ids and ``counts`` of documents, ``labels`` the ids
    and ``quality`` (1 good, 0 bad) of some. The thresholds are the lowest
    ones that together reject at most a share ``good_loss`` of the good rows.
    The fewer good rows there are, the less their highest scores say about
    other good texts: of n rows, thresholds rise by 1 / (n + 1) of the way to
    the highest possible score. So without good rows nothing is rejected.
    """
    rows = bounded_sample(counted, FOREST_ROWS, id).select("counts.*").toArrow()
    counts = np.stack([rows[name].to_numpy() for name in COUNTS], 1) if len(rows) else np.zeros((0, len(COUNTS)))
    values = rule_statistics(counts)
    model = RuleModel([fit_forest(values[:, [k]], TREES, ROWS_PER_TREE, seed=11 + k) for k in range(STATISTICS)])
    good = labels.where("quality = 1").select(F.col(id).alias("__id"))
    scored = counted.join(good, counted[id] == good["__id"]).select(F.posexplode(score_bins(F.col("counts"), model)).alias("statistic", "bin"))
    found = np.zeros((STATISTICS, BINS + 1), np.int64)
    for r in scored.groupBy("statistic", "bin").count().collect():
        found[r["statistic"], r["bin"]] = r["count"]
    # Rows in each bin and above; the highest bin with too many of them is the last to pass.
    above = np.cumsum(found[:, ::-1], 1)[:, ::-1]
    too_many = above > good_loss / STATISTICS * found.sum(1, keepdims=True)
    limits = np.maximum(BINS - np.argmax(too_many[:, ::-1], 1), 1) / BINS
    model.limits = limits + (1 - limits) / (found[0].sum() + 1)
    return model


def score_bins(counts: Column, model: RuleModel) -> Column:
    """Every statistic's anomaly in steps of 1 / ``BINS``, rounded up."""

    def bins(column: pa.Array) -> pa.Array:
        out = np.ceil(model.scores(struct_counts(column)) * BINS).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * STATISTICS), pa.array(out.ravel()))

    return F.arrow_udf(bins, "array<int>").asNondeterministic()(counts)


def anomaly_score(counts: Column, model: RuleModel) -> Column:
    """The forest's score of a ``counts`` struct, 0 to 1: that of the oddest statistic, whose threshold counts as 0.5."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.minimum((model.scores(struct_counts(column)) / (2 * model.limits)).max(1), 1))

    return F.arrow_udf(score, "double").asNondeterministic()(counts)


def judge(df: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly`` and ``kept`` to rows with a ``counts`` struct."""
    few = F.col("counts.n_words") < LEAST_WORDS
    repeated = 100 * F.col("counts.n_repeat_words") > REPEATED_PERCENT * F.col("counts.n_words")
    df = df.withColumn("base_failed", few | repeated).withColumn("anomaly", anomaly_score(F.col("counts"), model))
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= 0.5))
