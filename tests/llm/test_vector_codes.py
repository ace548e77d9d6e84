"""Vector codes, against comparing every part with every entry. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
from math import floor, isfinite

import numpy as np
import pytest

from tillflow.llm.vector_codes import compress, decode, nearest


def closest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))


def coded(rows):
    """{id: (code, error, error of its label, digest of the codebooks)}"""
    kept = sorted((k, [floor(256 * x) for x in v], label) for k, v, label in rows if v and None not in v and all(map(isfinite, v)))
    width = len(kept[0][1]) // 16
    cut = {k: [v[at : at + width] for at in range(0, len(v), width)] for k, v, _ in kept}
    books = [[cut[k][part] for k, _, _ in kept[:64]] for part in range(16)]
    for _ in range(2):
        for part, book in enumerate(books):
            own = {}
            for k in cut:
                own.setdefault(closest(cut[k][part], book)[1], []).append(cut[k][part])
            for entry, members in own.items():
                book[entry] = [sum(x) // len(members) for x in zip(*members)]
    found = {k: [closest(v, book) for v, book in zip(parts, books)] for k, parts in cut.items()}
    error = {k: sum(d for d, _ in f) for k, f in found.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {k: ("".join(f"{e:02x}" for _, e in found[k]), error[k], sum(error[j] for j, _, other in kept if other == label), digest) for k, _, label in kept}


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_brute_force(spark, count):
    dice = np.random.default_rng(count)
    vectors = dice.normal(size=(count, 48)).round(int(dice.integers(0, 3))) / 4
    rows = [(3 * k, [float(x) for x in v], [None, "a", "b"][k % 3]) for k, v in enumerate(vectors)]
    rows += [(1, None, "a"), (4, [None] * 48, "a"), (7, [float("nan")] * 48, "b"), (10, [float("-inf")] * 48, None), (13, [], "b"), (9001, rows[0][1], "b")]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label string, code string").repartition(4)
    got = {r["vec_id"]: tuple(r)[1:] for r in compress(frame).collect()}
    assert got == coded(rows)
    short = spark.createDataFrame([(5, [1.0], "a", ""), (9999, [1.0] * 16, "a", "")], frame.schema)
    assert compress(frame.union(short)).count() == len(got)
    assert compress(frame.limit(0)).collect() == []


def test_search_takes_the_lower_of_equal_entries():
    book = np.array([[5, 5], [0, 2], [2, 0], [0, 2], [1, 1]])
    entry, distance = nearest(np.array([[0, 0], [9, 9], [0, 2], [2, 2]]), book)
    assert entry.tolist() == [4, 0, 1, 4] and distance.tolist() == [2, 32, 0, 2]


def test_codes_stand_for_the_entries():
    books = np.arange(32).reshape(2, 4, 4) * 256
    assert decode("0103", books).tolist() == [4, 5, 6, 7, 28, 29, 30, 31]
