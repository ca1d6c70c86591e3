"""Vector links against all pairs, with vectors that cannot link."""

from __future__ import annotations

import numpy as np

from fxpanel.llm import embedding_links


def test_links_against_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((30, 20))
    vectors = np.repeat(centres, 8, axis=0) + 0.2 * draw.standard_normal((240, 20))
    rows = [(i, v.astype("f4").tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 20, [1.0, None] * 10, [float("nan")] * 20, [float("inf")] * 20, [1.0, 2.0]]
    rows += [(240 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    unit = np.array([v for _, v in rows[:240]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(240)
    while ((lower := np.array([label[row].min() for row in near])) != label).any():
        label = lower
    found = {row.vec_id: row for row in embedding_links.link_vectors(table).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(240)] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(240)] == label.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(240, len(rows)))
    assert embedding_links.link_vectors(table.limit(0)).count() == 0


def test_links_across_a_whole_cell(spark):
    # Nearly a block's whole share lies along its first axis, from just below one border to the next.
    size = 32
    first = np.sqrt(embedding_links.block_shares(size, 0.95)[0]) - 5e-6
    turned = np.zeros((2, size))
    turned[:, 0] = -1e-7, first - 1e-7
    turned[:, embedding_links.BLOCK_DIMS] = np.sqrt(1 - turned[:, 0] ** 2)
    rows = [(i, v.tolist()) for i, v in enumerate(turned @ embedding_links.rotation(size).T)]
    found = embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), 0.95)
    assert [row.n_links for row in found.collect()] == [1, 1]


def test_rows_of_the_cell_below_are_not_compared_with_each_other(monkeypatch):
    monkeypatch.setattr(embedding_links, "ROWS_AT_ONCE", 4)
    draw = np.random.default_rng(5)
    for residents, guests in ((23, 31), (9, 0), (0, 12)):
        along = np.concatenate([np.sort(draw.standard_normal(n)) for n in (residents, guests)])
        met = [(a, b) for some, others in embedding_links.tiles(along, residents, 0.3)
               for a in range(some.start, some.stop) for b in range(others.start, others.stop) if a < b]
        near = {(a, b) for a in range(residents) for b in range(a + 1, len(along)) if abs(along[a] - along[b]) <= 0.3}
        assert len(met) == len(set(met)) and near <= set(met)
        assert all(a < residents for a, _ in met)
