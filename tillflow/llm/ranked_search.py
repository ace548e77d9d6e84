"""Rank documents for each query by weighted terms, reading sorted lists only as far as the answer needs.

Each task holds a block of documents as one list per term, sorted by what
the term adds to a document's score. A query reads its terms' lists from the
top. What it has read bounds every document's score from below; what its
unread lists can still add bounds it from above. Reading goes on until every
document that may belong to the answer, ties included, has its final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm import words
from tillflow.llm.lineage import cut

BEST = 50
FIRST_READ = 64
DOCUMENTS_PER_BLOCK = 1 << 16
# Terms of all queries that one reading of the index serves.
TERMS_PER_READING = 1 << 20
FILTER_BITS = 20

BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def text_terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, end row, the hash of every term, and each text's first term.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
    """
    for row, end, data, offsets in words.text_slices(column):
        data[(data >= 65) & (data <= 90)] += 32
        starts, ends, first = words.word_bounds(data, offsets, BETWEEN)
        yield row, end, words.word_hashes(data, starts, ends), first


def term_counts(wanted: np.ndarray | None = None):
    """(id, text) to (id, number of terms, distinct terms, how often each occurs).

    ``wanted`` keeps only terms whose hash begins with bits that are set in
    it, so that an index holds what its queries can ask for.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, terms, first in text_terms(batch.column(1)):
                text, n = np.repeat(np.arange(end - row), np.diff(first)), np.diff(first)
                if wanted is not None:
                    use = wanted[terms >> np.uint64(64 - FILTER_BITS)]
                    terms, text = terms[use], text[use]
                order = np.lexsort([terms, text])
                terms, text = terms[order], text[order]
                new = np.ones(len(terms), bool)
                new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                offsets = pa.array(np.searchsorted(text[at], np.arange(end - row + 1)).astype(np.int32))
                times = np.diff(np.append(at, len(terms)))
                columns = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (terms[at].view(np.int64), times)]
                yield pa.record_batch([batch.column(0)[row:end], pa.array(n), *columns], names=["member", "n", "terms", "times"])

    return count


INDEX = "n long, terms array<long>, times array<long>"


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], size: int, best: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents (0 to ``size``) that may be among the ``best`` by total score, with their final scores.

    ``lists`` holds each term's documents and what it adds to them, largest
    first. Scores below ``least`` are of no interest, nor is 0.
    """
    score = np.zeros(size, np.int64)
    read, step = [0] * len(lists), FIRST_READ
    more = list(range(len(lists)))
    while True:
        for k in more:
            docs, adds = (x[read[k] : read[k] + step] for x in lists[k])
            score[docs] += adds
            read[k] += len(docs)
        step *= 2
        # What each list can still add at most, to those documents that were not yet met in it.
        edge = [int(adds[at - 1]) if at < len(adds) else 0 for at, (_, adds) in zip(read, lists, strict=True)]
        rest = np.full(size, sum(edge))
        for k, (docs, _) in enumerate(lists):
            if edge[k]:
                rest[docs[: read[k]]] -= edge[k]
        bar = max(least, int(np.partition(score, size - best)[size - best]) if size > best else 0, 1)
        able = score + rest >= bar
        unsure = able & (rest > 0)
        if not unsure.any():
            able = np.flatnonzero(able)
            return able, score[able]
        count = int(unsure.sum())
        more = [k for k, (docs, _) in enumerate(lists) if edge[k] and unsure[docs[: read[k]]].sum() < count]


def search_blocks(queries: list[np.ndarray], terms: np.ndarray, weights: np.ndarray, documents: int, length: int, best: int):
    """Index rows to the ``best`` documents of a task for each query: (query, member, score).

    ``queries`` holds the numbers of each query's ``terms``, which are sorted;
    ``length`` is the number of terms of all ``documents`` together.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for block in blocks(batches):
            member, n, size = block["member"].to_numpy(), block["n"].to_numpy(), block.num_rows
            held = block["terms"].combine_chunks()
            term, times = held.flatten().to_numpy().view(np.uint64), block["times"].combine_chunks().flatten().to_numpy()
            doc = np.repeat(np.arange(size), held.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            use = terms[at] == term
            at, doc, times = at[use], doc[use], times[use]
            m = 50 + 50 * n * documents // length
            adds = weights[at] * (1_000_000_000 * times // (1000 * times + 20 * m[doc]))
            order = np.lexsort([-adds, at])
            at, doc, adds = at[order], doc[order], adds[order]
            begin = np.searchsorted(at, np.arange(len(terms) + 1))
            for k, query in enumerate(queries):
                lists = [(doc[begin[t] : begin[t + 1]], adds[begin[t] : begin[t + 1]]) for t in query if begin[t] < begin[t + 1]]
                if not lists:
                    continue
                ids, scores = found[k]
                near, score = read_lists(lists, size, best, int(scores[-1]) if len(scores) == best else 0)
                ids, scores = np.concatenate([ids, member[near]]), np.concatenate([scores, score])
                top = np.lexsort([ids, -scores])[:best]
                found[k] = ids[top], scores[top]
        query = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in found])
        columns = [np.concatenate([np.zeros(0, np.int64), *(pair[k] for pair in found)]) for k in range(2)]
        yield pa.record_batch([pa.array(x) for x in (query, *columns)], names=["query", "member", "score"])

    return search


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches to tables of about ``DOCUMENTS_PER_BLOCK`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(map(len, held)) + len(batch) > DOCUMENTS_PER_BLOCK:
            yield pa.Table.from_batches(held)
            held = []
        if len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def ranked_search(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", best: int = BEST
) -> DataFrame:
    """The ``best`` documents for each item: (item, rank, id, score), equal scores by ascending id.

    A term weighs more the fewer documents have it, counts for more the more
    often a document has it, and for less in a long document; all in whole
    numbers. Items without terms (null, empty), and those whose terms no
    document has, give no rows. Items that share an id are one query; rows
    whose id or item is null are left out. Documents that share an id are
    ranked each by itself. Terms are told apart by 64-bit hashes.
    """
    queries = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("item is not null")
    kind = queries.schema["item"].dataType.simpleString()
    asked = queries.mapInArrow(term_counts(), f"member {kind}, {INDEX}")
    asked = cut(asked.select(F.col("member").alias("item"), F.explode("terms").alias("term")).distinct())
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[[r[0] for r in asked.select(F.shiftrightunsigned("term", 64 - FILTER_BITS)).distinct().collect()]] = True

    source = docs.select(F.col(id).cast("long").alias("member"), F.col(text).alias("text")).where("member is not null")
    index = cut(source.mapInArrow(term_counts(wanted), f"member long, {INDEX}"))
    documents, length, terms = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.sum("n"), F.lit(asked.count())).first()
    holders = cut(index.select(F.explode("terms").alias("term")).groupBy("term").count().join(asked, "term"))
    readings = terms // TERMS_PER_READING + 1
    ranked = None
    for reading in range(readings if documents else 0):
        rows = holders.where(F.pmod(F.xxhash64("item"), F.lit(readings)) == reading).collect()
        if not rows:
            continue
        names = sorted({r["item"] for r in rows})
        place = {name: k for k, name in enumerate(names)}
        counts = {r["term"] % (1 << 64): r["count"] for r in rows}
        known = np.array(sorted(counts), np.uint64)
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * counts[t] + 1))) for t in known.tolist()], np.int64)
        number = {t: k for k, t in enumerate(known.tolist())}
        own: list[list[int]] = [[] for _ in names]
        for r in rows:
            own[place[r["item"]]].append(number[r["term"] % (1 << 64)])
        search = search_blocks([np.array(sorted(x)) for x in own], known, weights, documents, length, best)
        found = index.mapInArrow(search, "query long, member long, score long")
        named = docs.sparkSession.createDataFrame(list(enumerate(names)), f"query long, item {kind}")
        found = found.join(F.broadcast(named), "query").select("item", "member", "score")
        ranked = found if ranked is None else ranked.union(found)
    if ranked is None:
        ranked = index.select(F.lit(None).cast(kind).alias("item"), "member", F.col("n").alias("score")).limit(0)
    # First within parts of an item's rows, so that no task ranks the finds of all others.
    order = [F.desc("score"), "member"]
    for keys in (["item", F.pmod(F.xxhash64("member"), F.lit(64))], ["item"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item), "rank", F.col("member").alias(id), "score")
