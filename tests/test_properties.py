"""Property tests: random inputs against brute-force versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import random
from hypothesis import strategies as st
from tillflow.operators.joins import TimeBound, join_streams
from tillflow.operators.spells import spells
from tests.brute import spells as brute_spells
from tests.conftest import rows

DAY = 86_400_000


field_values = {
    "string": st.one_of(st.none(), st.text(max_size=20)),
    "long": st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
    "int": st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    "double": st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
}


def test_batch_spells_match_brute_force_on_random_cards(spark):
    rng = random.Random(7)
    events = []
    for card in ["hot"] * 300 + [f"c{i}" for i in range(40)]:
        events.append((card, rng.randrange(0, 14 * DAY) // 3_600_000 * 3_600_000 + rng.choice([0, 1, 999]), rng.choice([None, 1.5, 10.0])))
    # Exact 24-hour gaps must continue a spell.
    events += [("edge", 0, 1.0), ("edge", DAY, 1.0), ("edge", 2 * DAY + 1, 1.0)]
    df = spark.createDataFrame(events, "card string, t long, amount double")
    got = sorted((r["card"], r["spell_start_ms"], r["spell_end_ms"], r["events"]) for r in rows(spells(df, "card", "t", "amount", DAY)))
    want = sorted((k, s, e, n) for k, s, e, n, _ in brute_spells(events, DAY))
    assert got == want


def test_bucketed_join_matches_nested_loops_on_random_times(spark):
    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 2)
    left = [(rng.choice("ab"), t0 + dt.timedelta(seconds=rng.randrange(0, 3600)), i) for i in range(150)]
    right = [(rng.choice("abc"), t0 + dt.timedelta(seconds=rng.randrange(0, 3600)), j) for j in range(150)]
    right += [(k, t + dt.timedelta(seconds=300), -1 - i) for i, (k, t, _) in enumerate(left[:10])]  # inclusive end
    ldf = spark.createDataFrame(left, "k string, lt timestamp, li int")
    rdf = spark.createDataFrame(right, "rk string, rt timestamp, ri int")
    got = sorted((r["li"], r["ri"]) for r in rows(join_streams(ldf, rdf, [("k", "rk")], TimeBound("lt", "rt", upper_seconds=300))))
    want = sorted((li, ri) for k, lt, li in left for rk, rt, ri in right if k == rk and lt <= rt <= lt + dt.timedelta(seconds=300))
    assert got == want


def test_previous_row_matches_a_sort_on_random_rows(spark):
    from pyspark.sql import functions as F

    from tillflow.operators.sequence import with_previous

    rng = random.Random(5)
    data = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randrange(0, 500), i, float(rng.randrange(100))) for i in range(600)]
    df = spark.createDataFrame(data, "k string, t long, o long, v double")
    out = with_previous(df, "k", ["t", "o"], F.floor(F.col("t") / 37), ["v", "o"])
    got = {r["o"]: (r["prev_v"], r["prev_o"]) for r in rows(out)}
    want = {}
    for key in {d[0] for d in data}:
        ordered = sorted((d for d in data if d[0] == key), key=lambda d: (d[1], d[2]))
        prev = None
        for d in ordered:
            want[d[2]] = (None, None) if prev is None else (prev[3], prev[2])
            prev = d
    assert got == want
