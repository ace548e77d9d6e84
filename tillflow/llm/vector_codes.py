"""Compress vectors to one codebook index for each of their parts.

Vectors are scaled to whole numbers, so all sums and distances are exact and
do not depend on how Spark deals the rows. The nearest entry is searched in
the order of the entries' component sums: the square of the difference of two
sums, divided by the dimension, never exceeds the squared distance, so the
search ends once it exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.lineage import cut

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
# Scaled components beyond this count as this, so that squared distances stay within 64 bits.
LARGEST = 1 << 20


def whole_parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers: (vector, part, component)."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(len(column), parts, -1)


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry, the lower one of equals, and the squared distance."""
    width, count = rows.shape[1], len(book)
    order = np.argsort(book.sum(1), kind="stable")
    sums, own = book.sum(1)[order], rows.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best = np.full(len(rows), np.iinfo(np.int64).max // width)
    entry = np.full(len(rows), count)
    far = np.iinfo(np.int64).max
    at = np.arange(len(rows))
    while len(at):
        up = np.where(above[at] < count, sums[np.minimum(above[at], count - 1)] - own[at], far)
        down = np.where(below[at] >= 0, own[at] - sums[np.maximum(below[at], 0)], far)
        gap = np.minimum(up, down)
        within = gap < far
        within[within] = gap[within] ** 2 <= best[at[within]] * width
        at, rise = at[within], (up <= down)[within]
        tried = order[np.where(rise, above[at], below[at])]
        above[at] += rise
        below[at] -= ~rise
        distance = ((rows[at] - book[tried]) ** 2).sum(1)
        better = (distance < best[at]) | ((distance == best[at]) & (tried < entry[at]))
        best[at[better]], entry[at[better]] = distance[better], tried[better]
    return entry, best


def entry_sums(books: np.ndarray):
    """Vectors to the sums and counts of the parts that each entry is nearest to."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            parts = whole_parts(batch.column(0), len(books))
            for k, book in enumerate(books):
                entry, _ = nearest(parts[:, k], book)
                np.add.at(total[k], entry, parts[:, k])
                count[k] += np.bincount(entry, minlength=len(book))
        slot = np.arange(books.size)
        used = np.repeat(count.ravel(), books.shape[2])
        keep = used > 0
        yield pa.record_batch([pa.array(x[keep]) for x in (slot, total.ravel(), used)], names=["slot", "total", "count"])

    return add


def encode(books: np.ndarray):
    """(id, label, vector) to (id, label, code, error)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = whole_parts(batch.column(2), len(books))
            found = [nearest(parts[:, k], book) for k, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            error = np.sum([distance for _, distance in found], 0, dtype=np.int64)
            yield pa.record_batch([*batch.columns[:2], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], names=["member", "label", "code", "error"])

    return write


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[k] for book, k in zip(books, bytes.fromhex(code), strict=True)]) / SCALE


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of (member, vector) rows of one length: (part, entry, component).

    They start as the parts of the ``entries`` smallest members, and each
    round moves every entry to the mean of the parts nearest to it. Only sums
    leave the tasks.
    """
    first = vectors.orderBy("member", "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    books = whole_parts(first, parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(entry_sums(books), "slot long, total long, count long")
        for r in sums.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect():
            books.reshape(-1)[r["slot"]] = r["total"] // r["count"]
    return books


def compress(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(id, code, error, label_error, codebooks_sha256) of every usable vector.

    ``code`` has two hex digits for each part, ``error`` is the squared
    distance from the vector to what its code stands for, in whole steps of
    1/256, and ``label_error`` its sum over equal labels, nulls together.
    ``codebooks_sha256`` names the codebooks. Left out are vectors that are
    null or hold a null or non-finite component, and those whose length is not
    that of the smallest id's vector that can be cut into ``parts`` parts.
    Components beyond 4096 in size count as 4096. Rows that share an id are
    coded each by itself, and null ids come first.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0) & (F.size(vector) % parts == 0)
    usable = vectors.where(F.coalesce(whole, F.lit(False))).select(F.col(id).cast("long").alias("member"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    first = usable.orderBy("member", "vector").select(F.size("vector")).first()
    kind = usable.schema["label"].dataType.simpleString()
    shape = f"member long, label {kind}, code string, error long"
    if first is None:
        coded, name = usable.limit(0).mapInArrow(lambda rows: iter(()), shape), ""
    else:
        usable = usable.where(F.size("vector") == first[0])
        books = fit_codebooks(usable.drop("label"), parts, entries, rounds)
        coded = cut(usable.mapInArrow(encode(books), shape))
        name = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return joined.select(F.col("member").alias(id), "code", "error", "label_error", F.lit(name).alias("codebooks_sha256"))
