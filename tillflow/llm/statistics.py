"""Counts that describe how a text is written, over whole texts, computed with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillflow.llm import words
from tillflow.session import bound_text_batches

COUNTS = [
    "n_words",  # runs of characters other than ASCII blanks
    "word_chars",  # code points in words
    "n_symbols",  # characters of #*$%&|<>
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in three-word windows that the text has twice or more
    "n_lines",  # lines with a word
    "n_distinct_words",
    "n_capitals",  # A-Z
    "n_digits",  # 0-9
    "n_stops",  # characters of .,;:?
    "n_exclaims",  # exclamation marks
]
KINDS = {"n_symbols": b"#*$%&|<>", "n_capitals": bytes(range(65, 91)), "n_digits": b"0123456789", "n_stops": b".,;:?", "n_exclaims": b"!"}
FEATURES = 12


def _table(members: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


def _repeats(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values their text has twice or more, and how many distinct values each text has."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = words.mix(values + text.astype(np.uint64) * words.STIR)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    fresh = np.ones(len(keys), bool)
    fresh[1:] = ~same
    return again, np.bincount(text[order[fresh]], minlength=len(first) - 1)


def count_texts(column: pa.Array) -> np.ndarray:
    """One row of ``COUNTS`` for each text; null counts as empty."""
    parts = [np.zeros((0, len(COUNTS)), np.int64)]
    for _, _, data, offsets in words.text_slices(column):
        starts, ends, first = words.word_bounds(data, offsets)
        bytes_ = data[:-8]

        def within(mask: np.ndarray, edges: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[edges])

        out = {"n_words": np.diff(first), "word_chars": within(((bytes_ & 0xC0) != 0x80) & ~words.BLANK[bytes_])}
        out |= {name: within(_table(members)[bytes_]) for name, members in KINDS.items()}

        hashes = words.word_hashes(data, starts, ends)
        out["n_distinct_words"] = _repeats(hashes, first)[1]
        runs, begin = words.shingle_hashes(hashes, first, 3)
        again, _ = _repeats(runs, begin)
        at = np.flatnonzero(again) + np.repeat(first[:-1] - begin[:-1], within(again, begin))
        covered = np.zeros(len(starts) + 2, bool)
        for k in range(3):
            covered[at + k] = True
        out["n_repeat_words"] = within(covered[: len(starts)], first)

        breaks = np.flatnonzero(bytes_ == 10)
        opening = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        full = np.unique(np.searchsorted(opening, starts, "right") - 1)
        closing = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
        line_first = np.searchsorted(full, np.searchsorted(breaks, offsets) + np.arange(len(offsets)))
        lines = words.word_hashes(data, opening[full], closing[full])
        out["n_lines"] = np.diff(line_first)
        out["n_dup_lines"] = out["n_lines"] - _repeats(lines, line_first)[1]
        parts.append(np.stack([out[name] for name in COUNTS], 1))
    return np.concatenate(parts)


def features(counts: np.ndarray) -> np.ndarray:
    """Sizes on a logarithmic scale and shares, one row of ``FEATURES`` numbers for each row of ``COUNTS``."""
    c = dict(zip(COUNTS, counts.T.astype(float), strict=True))
    n, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    return np.stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / n,
            np.log1p(c["n_words"] / lines),
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / n,
            # Distinct words fall with length in any text; against the power law that natural text follows, they don't.
            c["n_distinct_words"] / n**0.85,
            np.minimum(c["n_symbols"] / n, 4),
            np.minimum(c["n_exclaims"] / n, 4),
            c["n_capitals"] / np.maximum(c["word_chars"], 1),
            c["n_digits"] / np.maximum(c["word_chars"], 1),
            np.minimum(c["n_stops"] / n, 2),
            (c["n_words"] == 0).astype(float),
        ],
        1,
    )


def text_counts(text):
    """Column: the counts of a text as a struct."""
    bound_text_batches(SparkSession.active())

    def count(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in count_texts(column).T], names=COUNTS)

    # Not to be repeated in each expression that reads one of its fields.
    return F.arrow_udf(count, ", ".join(f"{name} long" for name in COUNTS)).asNondeterministic()(text)


def struct_counts(column: pa.StructArray) -> np.ndarray:
    """The counts of a struct column as an array."""
    return np.stack([column.field(name).to_numpy(zero_copy_only=False) for name in COUNTS], 1)
