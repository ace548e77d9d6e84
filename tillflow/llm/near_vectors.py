"""Link vectors of one label whose cosine reaches a threshold, by random rotations and binary codes.

Every vector is coded once: the signs of its coordinates after random
rotations, and a correction factor that says how close these signs lie to it.
The inner product of one vector with another's signs, divided by that
factor, estimates their cosine without bias, and its error has a known bound.
Codes are compared among vectors that share one of several groups of signs.
Whole vectors are fetched only for pairs whose estimate leaves the threshold
within reach; these are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import cells, words
from tillflow.llm.components import components
from tillflow.llm.lineage import cut
from tillflow.llm.near_duplicates import linked_members

THRESHOLD = 0.98
# At a cosine of 0.98 two signs agree 94 times in 100, so a pair shares no table's 12 signs once in 100,000 times.
TABLES, SIGNS = 20, 12
ERRORS = 5.0
MEMBERS_PER_BLOCK = 512
# Coordinates are sent as whole numbers from -LEVELS to LEVELS, two in a byte.
LEVELS = 7
# Rebuilt signs are rounded to this part, so that an estimate is a sum of whole numbers and the same in every task.
GRID = 4096

CODE = "size long, signs binary, factor double, levels binary, step double"


def rotations(size: int) -> np.ndarray:
    """Random orthogonal matrices side by side, cut to one column for each sign."""
    dice = np.random.default_rng(size)
    count = TABLES * SIGNS
    return np.hstack([np.linalg.qr(dice.normal(size=(size, size)))[0] for _ in range(-(-count // size))])[:, :count]


def unit_rows(vectors: pa.Array, at: np.ndarray, size: int) -> np.ndarray:
    """The vectors at these places, all of ``size`` coordinates, scaled to length 1 in double precision."""
    rows = vectors.take(pa.array(at)).flatten().to_numpy().reshape(-1, size).astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def code_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vector, member, label, copies) to the same with each vector's code."""
    turned: dict[int, np.ndarray] = {}
    weights = 1 << np.arange(SIGNS)
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy()
        signs, levels = np.zeros((len(sizes), TABLES), np.uint16), np.empty(len(sizes), object)
        factor, step = np.zeros(len(sizes)), np.zeros(len(sizes))
        for size in np.unique(sizes):
            if size not in turned:
                turned[size] = rotations(size)
            at = np.flatnonzero(sizes == size)
            unit = unit_rows(batch.column(0), at, size)
            spun = unit @ turned[size]
            signs[at] = ((spun > 0).reshape(-1, TABLES, SIGNS) * weights).sum(2)
            factor[at] = np.abs(spun).sum(1)
            step[at] = np.abs(unit).max(1) / LEVELS
            whole = np.pad(np.rint(unit / step[at, None]) + LEVELS, ((0, 0), (0, size % 2))).astype(np.uint8)
            levels[at] = [x.tobytes() for x in whole[:, ::2] << 4 | whole[:, 1::2]]
        code = [pa.array(sizes, pa.int64()), pa.array([x.tobytes() for x in signs], pa.binary()), pa.array(factor), pa.array(levels, pa.binary()), pa.array(step)]
        yield pa.record_batch([*batch.columns, *code], names=[*batch.schema.names, "size", "signs", "factor", "levels", "step"])


def table_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(member, label hash, size, signs) to one (group, place, member) for each table."""
    for batch in batches:
        if not batch.num_rows:
            continue
        signs = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint16).reshape(-1, TABLES).astype(np.uint64)
        own = words.mix(batch.column(1).to_numpy().view(np.uint64) + batch.column(2).to_numpy().view(np.uint64) * words.MULTIPLY)
        table = np.arange(TABLES, dtype=np.uint64)
        group = words.mix(own[:, None] + signs * words.STIR + table * words.MULTIPLY)
        yield pa.record_batch(
            [pa.array(group.ravel().view(np.int64)), pa.array(np.tile(np.arange(TABLES, dtype=np.int32), len(signs))), pa.array(np.repeat(batch.column(0).to_numpy(), TABLES))],
            names=["group", "place", "member"],
        )


class Codes:
    """The codes of a table's rows, to tell which pairs the threshold is within reach of."""

    def __init__(self, rows: pa.Table, threshold: float, turned: dict[int, np.ndarray]):
        sizes, factor, self.step = (rows[name].to_numpy() for name in ("size", "factor", "step"))
        self.signs = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint16).reshape(-1, TABLES)
        self.place, self.threshold = rows["place"].to_numpy(), threshold
        self.levels = np.zeros((len(sizes), int(sizes.max())), np.float32)
        self.rebuilt, self.length, self.error = np.zeros_like(self.levels), np.zeros(len(sizes)), np.zeros(len(sizes))
        for size in np.unique(sizes):
            if size not in turned:
                turned[size] = rotations(size)
            at = np.flatnonzero(sizes == size)
            packed = np.frombuffer(b"".join(rows["levels"].take(pa.array(at)).to_pylist()), np.uint8).reshape(len(at), -1)
            self.levels[at, :size] = np.stack([packed >> 4, packed & 15], 2).reshape(len(at), -1)[:, :size].astype(np.float32) - LEVELS
            bits = (self.signs[at, :, None] >> np.arange(SIGNS, dtype=np.uint16) & 1).reshape(len(at), -1)
            rebuilt = (2.0 * bits - 1) @ turned[size].T / factor[at, None]
            self.rebuilt[at, :size] = np.rint(rebuilt * GRID)
            square = (rebuilt**2).sum(1)
            self.length[at] = np.sqrt(square)
            # What is rebuilt points along the vector, with a rest that has any direction across it.
            self.error[at] = np.maximum(square - 1, 0) * (1 - threshold**2) / max(size - 1, 1)

    def within_reach(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs may reach the threshold and share no signs in an earlier table, where they would count."""
        estimate = np.einsum("ij,ij->i", self.levels[left], self.rebuilt[right]) * self.step[left] / GRID
        rounding = (self.step[left] * self.length[right]) ** 2 / 12
        near = np.flatnonzero(estimate >= self.threshold - ERRORS * np.sqrt(self.error[right] + rounding) - 1e-3)
        first = (self.signs[left[near]] == self.signs[right[near]]).argmax(1) == self.place[left[near]]
        return near[first]


def undecided_members(threshold: float):
    """From each cell, the members with a pair of their own there that codes can't decide."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned: dict[int, np.ndarray] = {}
        for rows, begins in cells.whole_cells(batches):
            codes, open_rows = Codes(rows, threshold, turned), np.zeros(rows.num_rows, bool)
            for left, right in cells.pairs(begins):
                here = cells.counts_here(rows, left, right)
                left, right = left[here], right[here]
                near = codes.within_reach(left, right)
                open_rows[left[near]] = open_rows[right[near]] = True
            names = [*cells.CELL, "block", "place", "member"]
            yield from rows.select(names).filter(pa.array(open_rows)).combine_chunks().to_batches()

    return choose


def close_vectors(threshold: float):
    """Compute the undecided pairs of each cell and link those that reach the threshold."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned: dict[int, np.ndarray] = {}
        for rows, begins in cells.whole_cells(batches):
            codes, sizes = Codes(rows, threshold, turned), rows["size"].to_numpy()
            unit = np.zeros((len(sizes), int(sizes.max())))
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit[at, :size] = unit_rows(rows["vector"].combine_chunks(), at, size)
            member, copies = rows["member"].to_numpy(), rows["copies"].to_numpy()
            links, bridges = np.zeros(len(sizes), np.int64), cells.Bridges(rows)
            for left, right in cells.pairs(begins):
                near = codes.within_reach(left, right)
                left, right = left[near], right[near]
                near = np.einsum("ij,ij->i", unit[left], unit[right]) >= threshold
                left, right = left[near], right[near]
                bridges.add(left, right)
                here = cells.counts_here(rows, left, right)
                np.add.at(links, left[here], copies[right[here]])
                np.add.at(links, right[here], copies[left[here]])
            yield linked_members(member, links, bridges)

    return link


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """One row per id: (id, n_links, component_id, kept).

    ``n_links`` counts the other vectors of the same label with a cosine of
    the threshold or more, ``component_id`` is the smallest id reachable over
    links, ``kept`` is true for that id. Vectors that are null, empty, zero or
    hold a null or non-finite component, and those without a label, link with
    nothing, as do vectors of different lengths. Rows whose id is null are
    left out; of rows that share an id, one stands for all.
    """
    kind = vectors.schema[vector].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    source = vectors.select(F.col(id).cast("long").alias("member"), F.col(label).alias("label"), F.col(vector).cast(kind).alias("vector"))
    source = cut(source.where("member is not null").dropDuplicates(["member"]))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = source.where(F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    name = [F.xxhash64("label").alias("label"), F.xxhash64("vector").alias("name"), F.xxhash64(F.lit(1), "vector").alias("more")]
    named = usable.select("member", *name)
    classes = cut(named.groupBy("label", "name", "more").agg(F.min("member").alias("member"), F.count("*").alias("copies")))

    chosen = classes.select("member", "label", "copies").join(usable.select("member", "vector"), "member")
    coded = cut(chosen.select("vector", "member", "label", "copies").mapInArrow(code_vectors, f"vector {kind}, member long, label long, copies long, {CODE}"))
    groups = coded.select("member", "label", "size", "signs").mapInArrow(table_groups, "group long, place int, member long")
    crowded = groups.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    met = groups.join(crowded, "group").join(coded.drop("label", "vector", "copies"), "member")
    dealt = cells.deal(met, F.ceil(F.col("members") / MEMBERS_PER_BLOCK)).drop("members")
    undecided = dealt.mapInArrow(undecided_members(threshold), "group long, low_block int, high_block int, block int, place int, member long")
    fetched = undecided.join(coded.drop("label"), "member").repartition(*cells.CELL).sortWithinPartitions(*cells.CELL, "member")
    links = cut(fetched.mapInArrow(close_vectors(threshold), "member long, hub long, links long"))

    joined = components(links, "member", "hub").withColumnRenamed("node", "member")
    counts = links.groupBy("member").agg(F.sum("links").alias("links"))
    classes = classes.join(joined, "member", "left").join(counts, "member", "left").withColumnRenamed("member", "class")
    found = named.join(classes, ["label", "name", "more"]).select(
        "member", F.coalesce("component", "class").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return source.select("member").join(found, "member", "left").select(
        F.col("member").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "member").alias("component_id"),
        (F.coalesce("component", "member") == F.col("member")).alias("kept"),
    )
