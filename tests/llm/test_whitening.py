"""Whitened vectors against a plain fit of the distinct vectors."""

import math

import numpy as np
import pytest

from quayside.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<float>, x string, size int, slot int, n int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "own", 1, 2, 3) for k, v in vectors], SCHEMA).repartition(3)


def made_up_vectors(n, size=6, seed=1):
    draw = np.random.default_rng(seed)
    return [list(map(float, v)) for v in (draw.normal(size=(n, size)) * np.arange(1, size + 1) + 3).astype(np.float32)]


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_a_plain_fit(spark, by_count):
    vectors = made_up_vectors(60)
    rows = list(enumerate(vectors + vectors[:1] * 40 + vectors[5:9]))
    rows += [(900, None), (901, [1.0, None] * 3), (902, [1.0, math.nan] * 3), (903, [math.inf] * 6), (904, [])]
    got = whitened(table(spark, rows), components=4, weigh_by_count=by_count).collect()
    steps = {k: tuple(math.floor(256 * c) for c in v) for k, v in rows if k < 900}
    fit = np.array(list(steps.values()) if by_count else sorted(set(steps.values())))
    n, sums = len(fit), fit.sum(0)
    value, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(steps)
    signs = {}
    for r in got:
        x = np.array(steps[r.vec_id])
        assert (r.n, int(r.deviation)) == (n, int(((n * x - sums) ** 2).sum()))
        want = (x - sums / n) @ axes[:, -r.component] / np.sqrt(value[-r.component])
        assert abs(abs(r.whitened) - abs(want)) < 1e-6
        if abs(want) > 1e-3:
            signs.setdefault(r.component, set()).add(np.sign(r.whitened * want))
        assert abs(r.explained - value[-r.component] / value.sum()) < 1e-9
        assert r.identity_error < 1e-6
    assert all(len(s) == 1 for s in signs.values())


def test_large_entries_stay_exact(spark):
    rows = [(1, [2.0 ** 30, 0.0]), (2, [-(2.0 ** 30), 1.0]), (3, [0.0, 5.0])]
    got = {r.vec_id: r.deviation for r in whitened(table(spark, rows)).collect()}
    x = [(2 ** 38, 0), (-2 ** 38, 256), (0, 1280)]
    assert {k: int(v) for k, v in got.items()} == {
        k + 1: (3 * a) ** 2 + (3 * b - 1536) ** 2 for k, (a, b) in enumerate(x)}


def test_vectors_without_variance_other_lengths_and_empty_tables(spark):
    assert whitened(table(spark, [])).count() == 0
    same = whitened(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])])).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.identity_error is None for r in same)
    mixed = whitened(table(spark, [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (3, [5.0]), (4, [6.0])])).collect()
    assert sorted((r.vec_id, r.component, r.n) for r in mixed) == [(1, 1, 2), (1, 2, 2), (2, 1, 2), (2, 2, 2), (3, 1, 2), (4, 1, 2)]
