"""Tell a text's language by averaged embeddings of hashed subwords and a linear softmax.

A subword is a run of two to four bytes of the lower-cased text with blanks
at its ends at most; anything but letters counts as blank. Since the softmax is linear,
a text's scores are the mean of its subwords' scores, so prediction needs one
table of scores and no embeddings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import words
from tillflow.llm.samples import lot
from tillflow.session import bound_text_batches

BUCKETS = 1 << 15
SIZES = (2, 3, 4)
DIMENSIONS = 16
ROUNDS = 5
RATE = 20.0
TEXTS_PER_LANGUAGE = 600
CALIBRATION_SHARE = 0.25
SHARPNESS = (0.25, 0.5, 1.0, 2.0, 4.0)
LEFT_OUT = 4
UNKNOWN = "und"

BLANK = np.ones(256, bool)
BLANK[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


@dataclass
class LanguageModel:
    """Scores of every subword bucket by language, how sharp the softmax is, and the least score to accept."""

    languages: list[str] = field(default_factory=list)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 0), np.float32))
    sharpness: float = 1.0
    threshold: float = 0.0


def subwords(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of a text column: buckets of all subwords, and the index of each text's first one."""
    # Blanks of its own around every text keep texts from running into each other.
    lower = pa.compute.binary_join_element_wise(" ", pa.compute.utf8_lower(column), " ", "")
    for _, _, data, offsets in words.text_slices(lower, 1 << 19):
        text = np.where(BLANK[data], 32, data).astype(np.uint32)
        solid = text != 32
        size = len(text) - 8
        found, at = [], []
        for n in SIZES:
            inner = solid[1 : size + 1].copy() if n > 2 else solid[:size] | solid[1 : size + 1]
            for k in range(2, n - 1):
                inner &= solid[k : size + k]
            begin = np.flatnonzero(inner)
            code = sum(text[begin + k] << np.uint32(8 * k) for k in range(n)) + np.uint32(n)
            found.append(((code * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int32))
            at.append(np.searchsorted(begin, offsets))
        # Text by text, so that each text's subwords of all sizes lie together.
        first = np.sum(at, 0)
        together = np.empty(first[-1], np.int32)
        place = first[:-1].copy()
        for buckets, edge in zip(found, at, strict=True):
            count = np.diff(edge)
            together[np.repeat(place - edge[:-1], count) + np.arange(edge[-1])] = buckets[: edge[-1]]
            place += count
        yield together, first


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from a sample of about ``texts_per_language`` different whole texts of each value of ``lang``.

    Rows without text or language are left out. A quarter of the sample sets
    the sharpness and the threshold. With three languages or more, models
    that each leave some out show how texts in an unlearnt language score. The
    threshold rejects 99.9% of those, but never more than 0.1% of the right
    answers. Without rows, every text's language is unknown, and a single
    language is taken for that of every text with letters.
    """
    bound_text_batches(docs.sparkSession)
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    known = known.withColumn("name", F.xxhash64("text"))
    counts = {r["lang"]: r["count"] for r in known.select("lang", "name").distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel()
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, texts_per_language / counts[name]))])
    drawn = known.where(F.try_element_at(share, F.col("lang")) > lot("text")).dropDuplicates(["lang", "name"])
    sample = drawn.select("text", "lang").mapInArrow(bucket_shares, "lang string, buckets binary, shares binary")
    rows = [
        (languages.index(r["lang"]), np.frombuffer(r["buckets"], np.int32), np.frombuffer(r["shares"], np.float32))
        for r in sample.orderBy(F.xxhash64("buckets")).collect()
    ]
    held = int(len(rows) * CALIBRATION_SHARE)
    model = LanguageModel(languages, descend(rows[held:], len(languages)))
    if held:
        logits, right = text_logits(rows[:held], model.scores), np.array([k for k, _, _ in rows[:held]])
        strange = stranger_logits(rows[:held], rows[held:], len(languages))
        model.sharpness = min(SHARPNESS, key=lambda s: surprise(logits * s, right) + sum(surprise(x * s) for x in strange) / max(len(strange), 1))
        chance = softmax(logits * model.sharpness)
        hits = chance.max(1)[chance.argmax(1) == right]
        model.threshold = float(np.quantile(hits, 0.001)) if len(hits) else 0.0
        if strange:
            strangers = np.concatenate([softmax(x * model.sharpness).max(1) for x in strange])
            model.threshold = min(model.threshold, float(np.quantile(strangers, 0.999)))
    return model


def text_logits(rows: list[tuple[int, np.ndarray, np.ndarray]], scores: np.ndarray) -> np.ndarray:
    return np.stack([shares @ scores[buckets] for _, buckets, shares in rows]).astype(float)


def stranger_logits(held: list[tuple[int, np.ndarray, np.ndarray]], fitted: list[tuple[int, np.ndarray, np.ndarray]], languages: int) -> list[np.ndarray]:
    """Logits of held texts by models that never saw their language; at most ``LEFT_OUT`` models, each of two languages or more."""
    out = []
    for part in range(min(LEFT_OUT, languages) if languages > 2 else 0):
        known = [k for k in range(languages) if k % LEFT_OUT != part]
        texts = [row for row in held if row[0] not in known]
        rest = [(known.index(k), *row) for k, *row in fitted if k in known]
        if texts and rest:
            out.append(text_logits(texts, descend(rest, len(known))))
    return out


def surprise(logits: np.ndarray, right: np.ndarray | None = None) -> float:
    """Mean cross entropy with the right answers, held for certain but for one text's weight, or with no language in particular."""
    chance = np.log(softmax(logits) + 1e-12)
    even = -chance.mean(1)
    if right is None:
        return float(even.mean())
    doubt = 1 / (len(right) + 1)
    return float(np.mean((doubt - 1) * chance[np.arange(len(right)), right] + doubt * even))


def bucket_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang) to the distinct buckets of the text and their shares."""
    for batch in batches:
        out = []
        for buckets, first in subwords(batch.column(0)):
            for a, b in zip(first[:-1], first[1:], strict=True):
                value, count = np.unique(buckets[a:b], return_counts=True)
                out.append((value.tobytes(), (count / max(b - a, 1)).astype(np.float32).tobytes()))
        columns = [pa.array([x[k] for x in out], pa.binary()) for k in range(2)]
        yield pa.record_batch([batch.column(1), *columns], names=["lang", "buckets", "shares"])


def descend(rows: list[tuple[int, np.ndarray, np.ndarray]], languages: int) -> np.ndarray:
    """Stochastic gradient descent over (language, buckets, shares); returns every bucket's scores."""
    dice = np.random.default_rng(3)
    embeddings = dice.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, languages), np.float32)
    steps = ROUNDS * len(rows)
    for step in range(steps):
        if step % len(rows) == 0:
            order = dice.permutation(len(rows))
        language, buckets, shares = rows[order[step % len(rows)]]
        rate = RATE * (1 - step / steps)
        mean = shares @ embeddings[buckets]
        error = softmax((mean @ weights)[None])[0]
        error[language] -= 1
        back = weights @ error
        weights -= np.float32(rate * 0.05) * np.outer(mean, error)
        embeddings[buckets] -= np.float32(rate) * np.outer(shares, back)
    return embeddings @ weights


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    The language is ``und`` with score 0 for texts without a letter and nulls,
    and where the model knows no language. ``accepted`` is false for those
    and for scores below the model's threshold.
    """
    bound_text_batches(SparkSession.active())
    letter = regex.compile(r"\p{L}")

    def tell(column: pa.Array) -> pa.Array:
        names, scores = [], []
        width = len(model.languages)
        table = np.vstack([model.scores, np.zeros((1, width), np.float32)])
        for buckets, first in subwords(column):
            count = np.diff(first)
            if width:
                sums = np.add.reduceat(table[np.append(buckets, BUCKETS)], first[:-1], axis=0)
                chance = softmax(np.where(count > 0, 1, 0)[:, None] * sums / np.maximum(count, 1)[:, None] * model.sharpness)
                names.extend(chance.argmax(1))
                scores.extend(chance.max(1).tolist())
        for row, value in enumerate(column):
            if not width or not value.is_valid or not letter.search(value.as_py()):
                names[row : row + 1], scores[row : row + 1] = [-1], [0.0]
        langs = pa.array([*model.languages, UNKNOWN]).take(pa.array([x % (width + 1) for x in names], pa.int64()))
        values = np.array(scores, float)
        accepted = (values >= model.threshold) & (np.array(names, int) >= 0)
        return pa.StructArray.from_arrays([langs, pa.array(values), pa.array(accepted)], names=["lang_pred", "score", "accepted"])

    return F.arrow_udf(tell, "lang_pred string, score double, accepted boolean").asNondeterministic()(text)
