"""Pack tokenized documents into sequences of a fixed length with little padding.

Best fit is planned on the histogram of piece lengths instead of the pieces:
the plan says which ranks within a length take which places. Its size depends
on the sequence length only. The pieces then find their places by length and
rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.lineage import cut
from tillflow.llm.vocabulary import SPLIT, read_ranks, tokenizer_file
from tillflow.session import bound_text_batches

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
SPECIAL = {"<|endoftext|>": 50256}


def cut_tokens(size: int, limit: int) -> list[int]:
    """Where the pieces of ``size`` tokens begin, and the end: whole sequences, after a shorter first piece if any."""
    return [0, *range(size % limit or limit, size + 1, limit)] if size else [0]


def token_pieces(docs: DataFrame, id: str = "doc_id", text: str = "text", ranks_path: str | None = None, limit: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, keep_ids: bool = False) -> DataFrame:
    """The documents' tokens, each document closed by ``end_token``, cut into pieces of at most ``limit``.

    One row per piece: (id, piece, start, length, ids_crc32), and ``ids`` as
    little-endian 32-bit integers with ``keep_ids``. A null text is an empty
    one, which has the end token alone. Ids may be null or repeated.
    """
    bound_text_batches(docs.sparkSession)
    ranks = read_ranks(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken"))
    kind = docs.schema[id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        for batch in batches:
            rows, numbers, starts, sizes, sums, ids = [], [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                tokens = np.append(coder.encode_to_numpy(value.as_py() or "", allowed_special="all"), end_token).astype("<u4")
                edges = cut_tokens(len(tokens), limit)
                for number, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(a)
                    sizes.append(b - a)
                    sums.append(zlib.crc32(tokens[a:b]))
                    if keep_ids:
                        ids.append(tokens[a:b].tobytes())
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (starts, sizes, sums)] + [pa.array(ids, pa.binary())] * keep_ids
            yield pa.record_batch(columns, names=[id, "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)

    schema = f"`{id}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(id, text).mapInArrow(encode, schema)


def plan_best_fit(histogram: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest pieces first, over ``{length: count}``.

    Returns rows (length, first rank, end rank, pieces per sequence, first
    sequence, offset): the ranks fill consecutive sequences from the offset
    on, so many to each.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(limit + 1)]  # by free tokens: (first sequence, sequences)
    places, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left, room = 0, histogram[length], length
        while left:
            while room < limit and not free[room]:
                room += 1
            each = room // length
            if free[room]:
                first, sequences = free[room].pop()
            else:
                first, sequences = opened, -(-left // each)
                opened += sequences
            full = min(sequences, left // each)
            if full:
                places.append((length, rank, rank + full * each, each, first, limit - room))
                free[room - each * length].append((first, full))
                rank, left = rank + full * each, left - full * each
            if full < sequences and left:
                places.append((length, rank, rank + left, left, first + full, limit - room))
                free[room - left * length].append((first + full, 1))
                full, left = full + 1, 0
            if full < sequences:
                free[room].append((first + full, sequences - full))
    return places


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best fit gives each by its ``length`` (1 to ``limit``)."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            ranks = []
            for length in batch.column("length").to_pylist():
                ranks.append(seen[length])
                seen[length] += 1
            added = [pa.array([task] * len(ranks), pa.int32()), pa.array(ranks, pa.int64())]
            yield pa.record_batch([*batch.columns, *added], names=[*batch.schema.names, "__task", "__rank"])

    schema = pieces.limit(0).withColumns({"__task": F.lit(0), "__rank": F.lit(0).cast("long")}).schema
    ranked = cut(pieces.mapInArrow(rank, schema))
    counts = ranked.groupBy("length", "__task").agg(F.count("*").alias("count"))
    histogram = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = ranked.sparkSession.createDataFrame(
        plan_best_fit(histogram, limit), "length long, __from long, __to long, __each long, __first long, __at long"
    )
    earlier = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "__task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__before"))
    rows = ranked.join(counts, ["length", "__task"]).withColumn("__rank", F.col("__rank") + F.col("__before"))
    fits = (rows["length"] == places["length"]) & (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to"))
    step = F.col("__rank") - F.col("__from")
    return rows.join(F.broadcast(places), fits).select(
        *[rows[c] for c in pieces.columns],
        (F.col("__first") + F.floor(step / F.col("__each"))).cast("long").alias("sequence_id"),
        (F.col("__at") + step % F.col("__each") * rows["length"]).cast("long").alias("offset"),
    )
