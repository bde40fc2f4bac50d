import random
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cyclescope.llm import mixing
from cyclescope.llm.mixing import fit_budget, mix_sources


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4), min_size=1, max_size=4), st.integers(0, 300))
def test_budget_is_met_as_nearly_as_possible(counts, budget):
    length, count = np.array(sorted(counts)), np.array([counts[x] for x in sorted(counts)])
    taken = fit_budget(length, count, budget)
    assert (0 <= taken).all() and (taken <= count).all()
    # From an even share upwards, every choice was open.
    total = int(length @ count)
    least = count if budget >= total else count * max(0, budget - int(length.max())) // total
    best = min(abs(budget - int(length @ np.array(c))) for c in product(*(range(a, b + 1) for a, b in zip(least, count))))
    assert abs(budget - int(length @ taken)) == best


def test_large_budget(monkeypatch):
    draw = np.random.default_rng(3)
    length = np.unique(draw.integers(1, 200_000, 3000))
    count = draw.integers(1, 10**6, len(length))
    budget = int(length @ count) * 2 // 3 + 1
    assert int(length @ fit_budget(length, count, budget)) == budget


def shares(sizes, weights, repeats):
    """Targets by sharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full = {s: Fraction(0) for s in order}, set()
    while True:
        rest = sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        for s in order:
            target[s] = Fraction(repeats * sizes[s]) if s in full else Fraction(rest * weight[s], sum(weight[f] for f in free))
        over = {s for s in free if target[s] > repeats * sizes[s]}
        if not over:
            return target
        full |= over


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id bigint, source string, text string, number string, place int")


@pytest.mark.parametrize("partitions", ["3", "11"])
def test_sources_come_near_their_targets(spark, partitions):
    draw = random.Random(2)
    names = ["web"] * 40 + ["books", "Ä", "code", None, "wiki", "tiny"]
    rows = [(i, draw.choice(names), " ".join(["w"] * draw.randrange(40))) for i in range(1500)]
    rows += [(None, "web", "a b"), (None, None, None), (7, "web", None), rows[0], rows[0], (9, "blank", " \n"), (10**6, "web", "a\tb " * 3000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = mix_sources(table(spark, rows)).collect()
        again = mix_sources(table(spark, rows[::-1])).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert sorted((str(r.doc_id), str(r.source), r.size) for r in got) == sorted(
        (str(i), str(source), len((text or "").split())) for i, source, text in rows)
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
    for source, target in shares(sizes, mixing.WEIGHTS, mixing.REPEATS).items():
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert all(abs(r.target - target) < 1e-6 * max(1, target) for r in mine)
        shortest = min((r.size for r in mine if r.size), default=0)
        assert abs(sum(r.taken for r in mine) - target) <= max(1, shortest)


def test_no_words_and_no_documents(spark):
    assert mix_sources(table(spark, [])).collect() == []
    assert [(r.target, r.taken) for r in mix_sources(table(spark, [(1, "a", None), (2, None, "")])).collect()] == [(0.0, 0)] * 2
