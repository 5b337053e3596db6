import math

import numpy as np

from feedsmith.llm.whitening import whitened_components


def test_same_as_in_one_place(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(3_000, 6)) @ draw.normal(size=(6, 6)) + 3
    rows = [(k, v.tolist(), 1.0) for k, v in enumerate(vectors)]
    rows += [(10_000 + k, vectors[5].tolist(), 1.0) for k in range(900)] + [rows[7]]  # copies don't count in the fit
    bad = [None, [], [1.0] * 5, [1.0] * 7, [None] * 6, [math.nan] * 6, [1.0] * 5 + [-math.inf]]
    rows += [(20_000 + k, v, None) for k, v in enumerate(bad)]
    got = whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double").repartition(7)).collect()

    x = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - total / n) @ directions / np.sqrt(values)
    assert len(got) == 4 * (3_000 + 901)
    signs = {}
    for r in got:
        k, c = (r.vec_id if r.vec_id < 10_000 else 5), r.component - 1
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], total))
        assert math.isclose(abs(r.whitened), abs(want[k, c]), rel_tol=1e-6, abs_tol=1e-9)
        if abs(want[k, c]) > 1e-6:
            signs.setdefault(c, set()).add(r.whitened * want[k, c] > 0)
        assert math.isclose(r.explained, values[c] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


def test_tables_that_hardly_vary(spark):
    kind = "vec_id long, embedding array<double>"
    assert whitened_components(spark.createDataFrame([], kind)).count() == 0
    one = whitened_components(spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], kind)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.whitened, r.explained) for r in one) == [(v, c, 1, None, None) for v in (1, 2) for c in (1, 2)]
    two = whitened_components(spark.createDataFrame([(1, [0.5, 0.0]), (2, [1.0, 0.0])], kind)).collect()
    assert {(r.vec_id, r.component, r.whitened and abs(round(r.whitened, 9)), r.explained) for r in two} == {(1, 1, 1.0, 1.0), (1, 2, None, 0.0), (2, 1, 1.0, 1.0), (2, 2, None, 0.0)}
