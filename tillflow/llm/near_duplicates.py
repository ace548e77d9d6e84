"""Join texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same shingles form one class and are compared as one. Classes
that agree in a band of MinHash values are candidates. Their MinHash values
are compared a few at a time, and a pair is dropped once the posterior
probability that it reaches the threshold is below a tolerance. What remains
is linked into groups, inside which the shingle sets themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import cells, words
from tillflow.llm.components import components
from tillflow.llm.lineage import cut
from tillflow.session import bound_text_batches

THRESHOLD = 0.8
# 24 bands of 4 values: a pair at the threshold shares no band once in 300,000 times.
BANDS, BAND_VALUES = 24, 4
VALUES = BANDS * BAND_VALUES
STEP = 16
TOLERANCE = 1e-5
MEMBERS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 1 << 20


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After n compared values, the fewest matches with which a pair may still reach the threshold.

    With a uniform prior, the similarity after m matches of n has a beta
    distribution, whose tail above t equals the chance of at most m
    successes in n + 1 trials of probability t.
    """
    out = {}
    for n in range(STEP, VALUES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, two sums that name the shingle set, number of shingles, MinHash values as 16-bit numbers)."""
    dice = np.random.default_rng(7)
    shift, factor = dice.integers(0, 1 << 63, (2, VALUES), np.uint64)
    factor |= np.uint64(1)
    for batch in batches:
        for row, end, data, offsets in words.text_slices(batch.column(1)):
            starts, ends, first = words.word_bounds(data, offsets)
            shingles, begin = words.shingle_hashes(words.word_hashes(data, starts, ends), first)
            count = np.diff(begin)
            full = np.flatnonzero(count)
            at = begin[:-1][full]
            name = np.zeros((2, end - row), np.uint64)
            values = np.zeros((end - row, VALUES), np.uint16)
            if len(full):
                name[0, full] = np.add.reduceat(shingles, at)
                name[1, full] = np.add.reduceat(words.mix(shingles), at)
                for k in range(VALUES):
                    least = np.minimum.reduceat((shingles ^ shift[k]) * factor[k], at)
                    values[full, k] = words.mix(least) & np.uint64(0xFFFF)
            yield pa.record_batch(
                [batch.column(0)[row:end], *(pa.array(x.view(np.int64)) for x in name), pa.array(count), _binary(values)],
                names=["member", "name", "more", "shingles", "values"],
            )


def _binary(values: np.ndarray) -> pa.Array:
    size = values.shape[1] * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(values), [None, pa.py_buffer((np.arange(len(values) + 1) * size).astype(np.int32)), pa.py_buffer(values.tobytes())]
    )


def _values(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def band_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(member, values) to one (group, member) for each band."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = _values(batch.column(1)).reshape(-1, BANDS, BAND_VALUES).astype(np.uint64)
        group = np.arange(BANDS, dtype=np.uint64)[None, :] * words.MULTIPLY
        packed = sum(values[:, :, k] << np.uint64(16 * k) for k in range(BAND_VALUES))
        group = words.mix(words.mix(packed) + group)
        yield pa.record_batch(
            [pa.array(group.ravel().view(np.int64)), pa.array(np.repeat(batch.column(0).to_numpy(), BANDS))], names=["group", "member"]
        )


def likely_links(threshold: float, tolerance: float):
    """Link the members of each cell whose MinHash values leave the threshold within reach."""
    least = least_matches(threshold, tolerance)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begins in cells.whole_cells(batches):
            values, bridges = _values(rows["values"]), cells.Bridges(rows)
            for left, right in cells.pairs(begins):
                matches = np.zeros(len(left), np.int64)
                for n, m in least.items():
                    matches += (values[left, n - STEP : n] == values[right, n - STEP : n]).sum(1)
                    stay = matches >= m
                    left, right, matches = left[stay], right[stay], matches[stay]
                bridges.add(left, right)
            member, (ends, hub) = rows["member"].to_numpy(), bridges.links()
            yield pa.record_batch([pa.array(member[ends]), pa.array(member[hub])], names=["member", "hub"])

    return link


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, name, ...) to (..., distinct shingle hashes as bytes), for the rows whose shingles have that name."""
    for batch in batches:
        for row, end, data, offsets in words.text_slices(batch.column(0)):
            starts, ends, first = words.word_bounds(data, offsets)
            shingles, begin = words.shingle_hashes(words.word_hashes(data, starts, ends), first)
            own = np.flatnonzero(np.diff(begin))
            own = own[np.add.reduceat(shingles, begin[own]).view(np.int64) == batch.column(1).to_numpy()[row + own]] if len(own) else own
            sets = [np.unique(shingles[begin[k] : begin[k + 1]]).tobytes() for k in own]
            rest = batch.slice(row, end - row).take(pa.array(own))
            yield pa.record_batch([*rest.columns[2:], pa.array(sets, pa.binary())], names=[*rest.schema.names[2:], "set"])


def exact_links(threshold: float):
    """Compare the shingle sets of all members of each cell.

    One row for each member with links that count here, and one with 0 links
    for each bridge to a hub.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, begins in cells.whole_cells(batches):
            member, copies, bridges = rows["member"].to_numpy(), rows["copies"].to_numpy(), cells.Bridges(rows)
            links = np.zeros(rows.num_rows, np.int64)
            for a, b in zip(begins[:-1], begins[1:], strict=True):
                left, right = np.nonzero(np.triu(similar([np.frombuffer(x.as_py(), np.uint64) for x in rows["set"][a:b]], threshold)))
                left, right = left + a, right + a
                bridges.add(left, right)
                here = cells.counts_here(rows, left, right)
                np.add.at(links, left[here], copies[right[here]])
                np.add.at(links, right[here], copies[left[here]])
            yield linked_members(member, links, bridges)

    return link


def linked_members(member: np.ndarray, links: np.ndarray, bridges: cells.Bridges) -> pa.RecordBatch:
    """(member, hub, links): the members that have links, without a hub, and the bridges between members."""
    counted, (ends, hub) = np.flatnonzero(links), bridges.links()
    none = pa.nulls(len(counted), pa.int64())
    return pa.record_batch(
        [
            pa.array(np.concatenate([member[counted], member[ends]])),
            pa.concat_arrays([none, pa.array(member[hub])]),
            pa.array(np.concatenate([links[counted], np.zeros(len(ends), np.int64)])),
        ],
        names=["member", "hub", "links"],
    )


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of the threshold or more, as a matrix without its diagonal."""
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    value, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    use = shared[where]
    owner, where = owner[use], place[where[use]]
    order = np.argsort(where, kind="stable")
    owner, where = owner[order], where[order]
    common = np.zeros((len(sets), len(sets)))
    for begin in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(where, [begin, begin + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], where[a:b] - begin] = 1
        common += held @ held.T
    near = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
    np.fill_diagonal(near, False)
    return near


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per id: (id, class_id, component_id, n_links).

    ``class_id`` is the smallest id with the same shingles, ``component_id``
    the smallest id reachable over links, ``n_links`` the number of other
    texts linked directly. Texts without words (null, empty or blank) link
    with nothing. Texts of one to four words have one shingle of all their
    words. Rows whose id is null are left out. Rows that share an id count
    once; if their texts differ, one of them stands for all, the same in
    every run.
    """
    bound_text_batches(docs.sparkSession)
    source = docs.select(F.col(id).cast("long").alias("member"), F.col(text).alias("text")).where("member is not null")
    sketches = cut(source.mapInArrow(sketch_texts, "member long, name long, more long, shingles long, values binary"))
    named = sketches.groupBy("member").agg(
        F.min("name").alias("name"), F.min_by("more", "name").alias("more"), F.min_by("shingles", "name").alias("shingles")
    )
    full = named.where("shingles > 0")
    classes = cut(full.groupBy("name", "more").agg(F.min("member").alias("member"), F.count("*").alias("copies"), F.max("shingles").alias("shingles")))

    values = sketches.join(classes.select("member", "name", "more"), ["member", "name", "more"]).select("member", "values").dropDuplicates(["member"])
    values = cut(values)
    buckets = values.mapInArrow(band_buckets, "group long, member long")
    crowded = buckets.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    met = buckets.join(crowded, "group").join(values, "member")
    likely = cells.deal(met, F.ceil(F.col("size") / MEMBERS_PER_BLOCK)).mapInArrow(
        likely_links(threshold, tolerance), "member long, hub long"
    )
    groups = cut(components(likely, "member", "hub").withColumnsRenamed({"node": "member", "component": "group"}))

    held = groups.join(classes, "member")
    size = held.groupBy("group").agg(
        F.greatest(F.ceil(F.count("*") / MEMBERS_PER_BLOCK), F.ceil(F.sum("shingles") / SHINGLES_PER_BLOCK)).alias("blocks")
    )
    sets = source.join(held.join(size, "group"), "member").select("text", "name", "member", "group", "copies", "blocks")
    sets = sets.mapInArrow(shingle_sets, "member long, group long, copies long, blocks long, set binary").dropDuplicates(["member"])
    exact = cut(cells.deal(sets, F.col("blocks")).mapInArrow(exact_links(threshold), "member long, hub long, links long"))

    joined = components(exact, "member", "hub").withColumnRenamed("node", "class_id")
    links = exact.groupBy(F.col("member").alias("class_id")).agg(F.sum("links").alias("links"))
    classes = classes.withColumnRenamed("member", "class_id").join(joined, "class_id", "left").join(links, "class_id", "left")
    out = named.join(classes.drop("shingles"), ["name", "more"], "left")
    alone = F.col("shingles") == 0
    return out.select(
        F.col("member").alias(id),
        F.when(alone, F.col("member")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.col("member")).otherwise(F.coalesce("component", "class_id")).alias("component_id"),
        F.when(alone, F.lit(0)).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
    )
