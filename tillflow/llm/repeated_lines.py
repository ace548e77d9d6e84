"""Delete runs of lines that an earlier document, or an earlier place of the same one, already has.

A line goes if some run of ``RUN_WORDS`` words or more around it occurs
earlier. Windows of the fewest lines with so many words slide over every text,
and the smallest line hash of each window is a fingerprint. Two texts that
share such a run share its windows, hence their fingerprints. Only where a
fingerprint occurs in several texts are the windows around it compared, each
with its own first occurrence; together they cover the match as far as it
extends both ways. Lines are equal if their words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm import words
from tillflow.llm.lineage import cut
from tillflow.session import bound_text_batches

RUN_WORDS = 50

LINES = "member long, name long, numbers array<int>, key array<long>, least array<long>, begin array<int>, end array<int>, again array<boolean>"


def line_table(run_words: int):
    """(id, text hash, text) to the numbers of its lines with words, and its windows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in words.text_slices(batch.column(2)):
                lines, sizes, numbers, first = _lines(data, offsets)
                keys, least, begins, ends = windows(lines, sizes, first, run_words)
                owner = np.searchsorted(begins, first)
                opening = np.repeat(first[:-1], np.diff(owner))
                part = batch.slice(row, end - row)
                yield pa.record_batch(
                    [
                        *part.columns[:2],
                        _lists(first, numbers.astype(np.int32)),
                        _lists(owner, keys.view(np.int64)),
                        _lists(owner, least.view(np.int64)),
                        _lists(owner, (begins - opening).astype(np.int32)),
                        _lists(owner, (ends - opening).astype(np.int32)),
                        _lists(owner, _seen_before(keys, opening)),
                    ],
                    names=["member", "name", "numbers", "key", "least", "begin", "end", "again"],
                )

    return read


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, word count and number within its text of every line with words, and each text's first such line."""
    starts, ends, _ = words.word_bounds(data, offsets)
    breaks = np.flatnonzero(data[:-8] == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    opening = np.searchsorted(breaks, offsets[:-1]) + np.arange(len(offsets) - 1)
    line = np.searchsorted(begin, starts, "right") - 1
    full, where, sizes = np.unique(line, return_index=True, return_counts=True)
    place = (np.arange(len(starts)) - np.repeat(where, sizes)).astype(np.uint64)
    hashes = words.mix(words.word_hashes(data, starts, ends) + place * words.STIR)
    lines = words.mix(np.add.reduceat(hashes, where)) if len(full) else np.zeros(0, np.uint64)
    first = np.append(np.searchsorted(full, opening), len(full))
    return lines, sizes, full - np.repeat(opening, np.diff(first)), first


def windows(lines: np.ndarray, sizes: np.ndarray, first: np.ndarray, run_words: int) -> tuple[np.ndarray, ...]:
    """The fewest lines with ``run_words`` words from each line on and up to each line, in order: hash, least line hash, first line, end."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    run_end = np.searchsorted(before, before[:-1] + run_words)
    run_begin = np.searchsorted(before, before[1:] - run_words, "right") - 1
    opens = np.flatnonzero(run_end <= np.repeat(first[1:], np.diff(first)))
    closes = np.flatnonzero(run_begin >= np.repeat(first[:-1], np.diff(first)))
    closes = closes[run_end[run_begin[closes]] != closes + 1]  # the others are found from their first line on
    begins, ends = np.concatenate([opens, run_begin[closes]]), np.concatenate([run_end[opens], closes + 1])
    order = np.lexsort([ends, begins])
    begins, ends = begins[order], ends[order]
    keys, at, k = np.zeros(len(begins), np.uint64), np.arange(len(begins)), 0
    least = np.full(len(begins), np.iinfo(np.uint64).max, np.uint64)
    while len(at):
        keys[at] = words.mix(keys[at] * words.MULTIPLY + lines[begins[at] + k])
        least[at] = np.minimum(least[at], lines[begins[at] + k])
        k += 1
        at = at[ends[at] > begins[at] + k]
    return keys, least, begins, ends


def _seen_before(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which keys their text has at an earlier place too."""
    again = np.ones(len(keys), bool)
    again[np.unique(words.mix(keys + text.astype(np.uint64) * words.STIR), return_index=True)[1]] = False
    return again


def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(member, key, least, begin, end, again) to one row for each fingerprint of a text, with the windows that chose it."""
    for batch in batches:
        size = batch.column(1).value_lengths().to_numpy()
        text = np.repeat(np.arange(len(size)), size)
        key, least, begin, end, again = (c.flatten() for c in batch.columns[1:])
        order = np.lexsort([least.to_numpy(), text])
        text, least = text[order], least.to_numpy()[order]
        new = np.ones(len(order), bool)
        new[1:] = (text[1:] != text[:-1]) | (least[1:] != least[:-1])
        at = np.flatnonzero(new)
        around = pa.StructArray.from_arrays([c.take(pa.array(order)) for c in (key, begin, end, again)], names=["key", "begin", "end", "again"])
        held = pa.ListArray.from_arrays(pa.array(np.append(at, len(order)).astype(np.int32)), around)
        yield pa.record_batch([pa.array(least[at]), batch.column(0).take(pa.array(text[at])), held], names=["print", "member", "windows"])


def joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(member, name, line numbers, windows) to the runs that the windows cover, as first and last line numbers."""
    for batch in batches:
        runs = []
        for row in range(batch.num_rows):
            numbers, found = batch.column(2)[row].values.to_numpy(), batch.column(3)[row].values
            opened, closed = (np.bincount(found.field(k).to_numpy(), minlength=len(numbers) + 1) for k in range(2))
            covered = np.cumsum(opened - closed) > 0
            edges = np.flatnonzero(np.diff(covered, prepend=False))
            runs.append([{"begin": a, "end": b} for a, b in zip(numbers[edges[::2]].tolist(), numbers[edges[1::2] - 1].tolist(), strict=True)])
        column = pa.array(runs, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))
        yield pa.record_batch([*batch.columns[:2], column], names=["member", "name", "removed_runs"])


def without_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` with repeated runs of lines deleted from the text, and ``removed_runs``, the runs' first and last line numbers.

    The occurrence in the smallest id stays, and the first one within it. A
    run counts from ``run_words`` words on; shorter repeats stay, such as a
    common closing line by itself. Blank lines between deleted lines go too.
    ``removed_runs`` is null where nothing was deleted. Null texts stay null, and rows whose id is null stay as they are.
    Of different texts under one id, one takes part and the others stay as
    they are; equal rows are treated alike. Other columns pass through.
    """
    bound_text_batches(docs.sparkSession)
    name = F.xxhash64(F.col(text))
    source = docs.select(F.col(id).cast("long").alias("member"), name.alias("name"), F.col(text).alias("text")).where("member is not null")
    table = cut(source.mapInArrow(line_table(run_words), LINES).where("size(key) > 0").dropDuplicates(["member"]))

    window = "struct<key: long, begin: int, end: int, again: boolean>"
    places = table.select("member", "key", "least", "begin", "end", "again").mapInArrow(fingerprints, f"print long, member long, windows array<{window}>")
    # Written first, the counted sides are dealt anew for their joins, and Spark can split what a very common line or passage brings together.
    shared = cut(places.groupBy("print").agg(F.count("*").alias("texts")).where("texts > 1").select("print"))
    # A text's own first place of a window; it stays in the smallest text that has it.
    opening = places.join(shared, "print").select("member", F.inline(F.filter("windows", lambda w: ~w["again"]))).drop("again")
    opening = cut(opening)
    origins = cut(opening.groupBy("key").agg(F.min("member").alias("source"), F.count("*").alias("texts")).where("texts > 1").drop("texts"))
    later = opening.join(origins, "key").where("member != source").select("member", "begin", "end")
    repeated = places.select("member", F.inline(F.filter("windows", lambda w: w["again"]))).select("member", "begin", "end")
    found = later.union(repeated)
    found = found.groupBy("member").agg(F.collect_list(F.struct("begin", "end")).alias("found"))
    found = table.select("member", "name", "numbers").join(found, "member")
    runs = found.mapInArrow(joined_runs, "member long, name long, removed_runs array<struct<begin: int, end: int>>")
    runs = runs.select(F.struct("member", "name").alias("__key"), "removed_runs")

    own = F.struct(F.col(id).cast("long").alias("member"), name.alias("name"))
    kept = F.filter(
        F.split(F.col(text), "\n", -1), lambda line, k: ~F.exists("removed_runs", lambda run: k.between(run["begin"], run["end"]))
    )
    joined = docs.drop("removed_runs").withColumn("__key", own).join(runs, "__key", "left")
    return joined.withColumn(text, F.when(F.col("removed_runs").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))).drop("__key")
