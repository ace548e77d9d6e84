"""Score documents for quality by a kernel ridge regression on how they are written.

Random Fourier features stand for a Gaussian kernel over the documents'
features. Every partition of labelled rows sums its part of the normal
equations. Isotonic regression on other labelled rows turns the fitted values
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.samples import lot
from tillflow.llm.statistics import COUNTS, features, struct_counts

WAVES = 256
WIDTH = 2.0
RIDGE = 1e-3
CALIBRATION_SHARE = 0.25
BINS = 1000


@dataclass
class ScoreModel:
    """Scale of the features, the random waves, the ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def expand(self, counts: np.ndarray) -> np.ndarray:
        """The random Fourier features of each row, and a constant."""
        x = np.clip((features(counts) - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(x @ self.waves + self.phase) * np.sqrt(2 / self.waves.shape[1]), np.ones((len(x), 1))])


def fit_score(counted: DataFrame, labels: DataFrame, id: str = "doc_id") -> ScoreModel:
    """Fit on all rows of ``labels`` (ids and ``quality`` 0 or 1) that ``counted`` (ids and ``counts``) has.

    Every row of ``counted`` has its part in the features' scale. Without
    labelled rows every score is 0.5.
    """
    mean, spread = feature_scale(counted)
    dice = np.random.default_rng(5)
    waves = dice.normal(0, 1 / WIDTH, (len(mean), WAVES))
    model = ScoreModel(mean, spread + 0.05, waves, dice.uniform(0, 2 * np.pi, WAVES), np.zeros(WAVES + 1), np.array([0.0]), np.array([0.5]))

    known = labels.where("quality in (0, 1)").select(F.col(id).alias("__id"), F.col("quality").cast("double").alias("quality"))
    known = counted.join(known, counted[id] == known["__id"]).select(id, "counts", "quality")
    fitted = known.where(lot(id) >= CALIBRATION_SHARE).select("counts", "quality")
    parts = fitted.mapInArrow(partial_sums(model), "line int, sums binary").repartition("line").mapInArrow(add_up, "line int, sums binary")
    sums = {r["line"]: np.frombuffer(r["sums"]) for r in parts.collect()}
    if not sums:
        return model
    gram = np.stack([sums[k] for k in range(WAVES + 1)])
    rows_fitted = gram[-1, -2]
    model.weights = np.linalg.solve(gram[:, :-1] + RIDGE * rows_fitted / WAVES * np.eye(WAVES + 1), gram[:, -1])

    held = known.where(lot(id) < CALIBRATION_SHARE)
    bins = held.groupBy(F.round(raw_score(F.col("counts"), model) * BINS).alias("bin")).agg(F.count("*").alias("n"), F.sum("quality").alias("good"))
    curve = sorted((r["bin"] / BINS, r["n"], r["good"]) for r in bins.collect())
    if curve:
        model.raw, model.calibrated = isotonic(*map(np.array, zip(*curve, strict=True)))
    return model


def feature_scale(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of every feature over all rows; 0 without rows."""
    parts = counted.select("counts").mapInArrow(feature_sums, "feature int, n long, total double, squares double")
    sums = parts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).orderBy("feature").collect()
    if not sums:
        size = features(np.zeros((1, len(COUNTS)))).shape[1]
        return np.zeros(size), np.zeros(size)
    n, total, squares = np.array([r[1:] for r in sums], float).T
    return total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0))


def feature_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and feature: rows, sum and sum of squares."""
    for batch in batches:
        if batch.num_rows:
            x = features(struct_counts(batch.column(0)))
            columns = [np.arange(x.shape[1], dtype=np.int32), np.full(x.shape[1], len(x)), x.sum(0), (x**2).sum(0)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["feature", "n", "total", "squares"])


def partial_sums(model: ScoreModel):
    """Sum one partition's part of the normal equations: a row for each of their lines."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, any_rows = np.zeros((WAVES + 1, WAVES + 2)), False
        for batch in batches:
            if batch.num_rows:
                z = model.expand(struct_counts(batch.column(0)))
                total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
                any_rows = True
        if any_rows:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array([x.tobytes() for x in total])], names=["line", "sums"])

    return add


def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partitions' sums line by line."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for line, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[line] = total.get(line, 0) + np.frombuffer(sums)
    yield pa.record_batch([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], names=["line", "sums"])


def isotonic(raw: np.ndarray, count: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the share of good rows: points to interpolate between.

    Half a good and half a bad row are added to each level part, so that no
    score is certain.
    """
    blocks: list[list[float]] = []  # first and last raw value, rows, good rows
    for x, n, g in zip(raw, count, good, strict=True):
        blocks.append([x, x, n, g])
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, last, n_, g_ = blocks.pop()
            blocks[-1][1:] = last, blocks[-1][2] + n_, blocks[-1][3] + g_
    level = np.maximum.accumulate([(g + 0.5) / (n + 1) for _, _, n, g in blocks])
    return np.array([x for b in blocks for x in b[:2]]), np.repeat(level, 2)


def raw_score(counts: Column, model: ScoreModel) -> Column:
    """The regression's value before calibration."""

    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.clip(model.expand(struct_counts(column)) @ model.weights, -1, 2))

    return F.arrow_udf(score, "double").asNondeterministic()(counts)


def quality_score(counts: Column, model: ScoreModel) -> Column:
    """Probability from 0 to 1 that a text with these ``counts`` is good."""

    def score(column: pa.Array) -> pa.Array:
        raw = np.clip(model.expand(struct_counts(column)) @ model.weights, -1, 2)
        return pa.array(np.interp(raw, model.raw, model.calibrated))

    return F.arrow_udf(score, "double").asNondeterministic()(counts)
